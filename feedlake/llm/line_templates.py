"""Line dedup: a log-template tree finds the lines that recur across documents with changing fields.

A line goes down a tree: by its number of tokens, then by its leading tokens, where tokens with digits count
as variable. In a leaf, rare tokens are variable too. The leaf's most frequent line takes those that match it
in enough tokens as one template, and the step is repeated on the lines left. Everything is an aggregate or a join on these keys; hashes stand for the lines except in
leaves that enough documents reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAVES_BROADCAST = 1_000_000  # leaves up to this many are sent to the scan; beyond it they are joined by a shuffle
_BETWEEN = "[ \\t\\x0b\\f\\r]{2,}|[\\t\\x0b\\f\\r]"  # all but single spaces, which stay as they are
_VARIABLE = "(?<![^ ])[^ 0-9]*+[0-9][^ ]*"  # starts at a token only, so that long tokens are read once


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 20, depth: int = 3, alike: float = 0.7) -> DataFrame:
    """``docs`` with the lines of recurring templates cut from the text, and ``n_lines`` and ``n_dropped``.

    A template recurs when its lines stand in ``min_docs`` different documents. Copies of a document count
    once, also with words changed: documents are told apart by a line of their own, which shares no run of
    words with a common line, and those that have none by their templates. So a line that recurs only
    because whole documents were copied stays. ``depth`` leading tokens lead to a
    leaf, and to more leaves where its most frequent line has too few like it. Lines are of one template when
    a share of ``alike`` of their tokens is equal, counting only tokens that ``min_docs`` lines of the leaf
    have in that place. Lines of any length count; blank lines stay. A null
    text stays null with no lines. A text that loses all its lines becomes empty, and its row stays. Rows that repeat an id are handled one by one; columns that are
    already called ``n_lines`` or ``n_dropped`` are replaced.
    """
    key = [F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_id"), F.xxhash64(text_col).alias("_text")]
    lines = _lines(docs.where(F.col(text_col).isNotNull()), key, F.col(text_col), depth)
    placed = lines.withColumn("parts", _parts(F.col("tokens"))).drop("tokens").checkpoint()
    cut = placed.join(_recurring(placed, _templates(lines, placed, min_docs, depth, alike), min_docs), "form", "left_semi")
    cut = cut.groupBy("_id", "_text").agg(F.collect_set("at").alias("_cut"))
    marked = docs.withColumns({"_id": key[0], "_text": key[1]}).join(cut, ["_id", "_text"], "left")
    lines = F.split(F.col(text_col), "\n")
    stay = F.filter(lines, lambda _, i: ~F.array_contains("_cut", i))
    text = F.when(F.col("_cut").isNull(), F.col(text_col)).otherwise(F.array_join(stay, "\n"))
    counts = {"n_lines": lines, "n_dropped": F.col("_cut")}
    counts = {name: F.when(found.isNull(), F.lit(0)).otherwise(F.size(found)).cast("long") for name, found in counts.items()}
    return marked.withColumns(counts).withColumn(text_col, text).drop("_id", "_text", "_cut")


def _lines(docs: DataFrame, key: list[Column], text: Column, depth: int) -> DataFrame:
    """``(_id, _text, at, tokens, form, leaf)`` of every line with text: its tokens with variable fields, their hash
    and the hash of their number and the leading ones."""
    lines = docs.select(*key, F.posexplode(F.split(F.regexp_replace(text, _BETWEEN, " "), "\n")).alias("at", "tokens"))
    lines = lines.withColumn("tokens", F.trim("tokens")).where("tokens != ''")
    lines = lines.withColumn("tokens", F.when(F.col("tokens").rlike("[0-9]"), F.regexp_replace("tokens", _VARIABLE, "<*>")).otherwise(F.col("tokens")))
    gaps = F.length("tokens") - F.length(F.replace(F.col("tokens"), F.lit(" "), F.lit("")))
    return lines.withColumns({"form": F.xxhash64("tokens"), "leaf": F.xxhash64(gaps, F.substring_index("tokens", " ", depth))})


def _parts(tokens: Column, words: int = 5, most: int = 8) -> Column:
    """The smallest hashes of a line's runs of ``words`` tokens, most of which outlast a few changed words."""

    def runs(line: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(line) - words, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(line, i + k) for k in range(words))))

    # Held in an array of one, the split line is made once and not for every run.
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(F.array(F.split(tokens, " ")), runs)))), 1, most)


def _templates(lines: DataFrame, placed: DataFrame, min_docs: int, depth: int, alike: float) -> DataFrame:
    """``(form, template)`` of the lines whose templates may recur."""
    leaves = placed.groupBy("leaf").agg(F.count_distinct("_text").alias("docs")).where(F.col("docs") >= min_docs).select("leaf").checkpoint()
    leaves = F.broadcast(leaves) if leaves.count() <= LEAVES_BROADCAST else leaves
    docs = placed.join(leaves, "leaf", "left_semi").groupBy("form").agg(F.count_distinct("_text").alias("docs"))
    forms = lines.select("leaf", "form", "tokens").join(leaves, "leaf", "left_semi").distinct().join(docs, "form")
    forms = _with_fields(forms.withColumn("tokens", F.transform(F.split("tokens", " "), lambda token: F.hash(token))).checkpoint(), min_docs)
    forms = forms.where(F.size(F.filter("tokens", lambda token: token != 0)) >= alike * F.size("tokens")).checkpoint()
    left, found = forms.groupBy("tokens").agg(F.sum("docs").alias("docs")).withColumn("depth", F.lit(depth)), None
    equal = F.size(F.filter(F.zip_with("tokens", "leader", lambda a, b: (a == b) & (a != 0)), lambda same: same))
    while True:
        left = left.withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", F.lit(1), F.col("depth"))))
        leaders = left.groupBy("leaf").agg(F.max_by("tokens", F.struct("docs", "tokens")).alias("leader"), F.sum("docs").alias("all")).where(F.col("all") >= min_docs)
        step = left.join(leaders, "leaf").withColumn("led", equal >= alike * F.size("tokens")).checkpoint()
        if found is not None and step.isEmpty():
            return forms.join(found, "tokens").select("form", "template")
        enough = step.where("led").groupBy("leaf").agg((F.sum("docs") >= min_docs).alias("enough"))
        step = step.join(enough, "leaf")
        taken = step.where("led and enough").select("tokens", F.xxhash64("leader").alias("template"))
        found = taken if found is None else found.unionByName(taken)
        # A leaf whose leader has too few lines is divided by further tokens, down to equal lines in the end.
        left = step.where("not (led and enough)").select("tokens", "docs", F.when(F.col("enough"), F.col("depth")).otherwise(2 * F.col("depth")).alias("depth"))


def _with_fields(forms: DataFrame, min_docs: int) -> DataFrame:
    """``(form, docs, tokens)`` with a zero for each token that fewer than ``min_docs`` lines of the leaf have in its place."""
    places = forms.select("leaf", "form", "docs", F.posexplode("tokens").alias("at", "token"))
    fixed = places.groupBy("leaf", "at", "token").agg(F.sum("docs").alias("lines")).where(F.col("lines") >= min_docs)
    places = places.join(fixed, ["leaf", "at", "token"], "left").withColumn("token", F.when(F.col("lines").isNull(), 0).otherwise(F.col("token")))
    return places.groupBy("form", "docs").agg(F.array_sort(F.collect_list(F.struct("at", "token")))["token"].alias("tokens"))


def _recurring(placed: DataFrame, templates: DataFrame, min_docs: int) -> DataFrame:
    """The forms whose templates recur."""
    templates = templates.checkpoint()
    texts = placed.join(templates, "form").groupBy("template").agg(F.count_distinct("_text").alias("docs"))
    common = templates.join(texts.where(F.col("docs") >= min_docs), "template", "left_semi").checkpoint()
    parts = placed.join(common, "form", "left_semi").select(F.explode("parts").alias("part")).distinct()
    others = placed.join(common, "form", "left_anti").select("form", F.explode("parts").alias("part"))
    varied = others.join(parts, "part", "left_semi").select("form", F.lit(None).cast("long").alias("template")).distinct()
    known = common.unionByName(varied).withColumn("known", F.lit(True))
    own = F.min(F.when(F.col("known").isNull(), F.col("form")))
    held = placed.join(known, "form", "left").groupBy("_text").agg(F.coalesce(own, F.min("template")).alias("copy"), F.collect_set("template").alias("held"))
    docs = held.select("copy", F.explode("held").alias("template")).groupBy("template").agg(F.count_distinct("copy").alias("docs"))
    return common.join(docs.where(F.col("docs") >= min_docs), "template", "left_semi").select("form")
