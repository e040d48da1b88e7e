"""End-to-end jobs built from the operators: the count job, daily feed runs, backfills and retention."""
