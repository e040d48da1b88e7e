"""Where data goes: JSON result folders and the partitioned raw zone."""
