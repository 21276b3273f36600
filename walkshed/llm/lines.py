"""Removal of lines that stand earlier in the corpus, word for word or with a few edits.

Equal lines meet by their hash. For near ones, a line is indexed by one block of characters more than
edits are allowed, half of them placed from its start and half from its end. A line within that many
edits holds one of the blocks unchanged, moved by no more characters than there are blocks beyond it.
Lines that share a block and nearly agree in how often common letters stand in them are compared by
their edit distance, computed within the allowed band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walkshed import tables
from walkshed.llm.columns import unused

#: A line may differ by one edit for each so many characters; shorter lines repeat only word for word.
CHARACTERS_PER_EDIT = 20

#: Lines whose lengths fall in the same band of so many characters have blocks of the same size.
BAND = 10

#: Letters that are counted, the most frequent first. Four bits hold a count's remainder by 16.
LETTERS = "etaoinshrdlcumw"


def _keys(wide: Column, size: Column, band: Column, edits: int) -> list[Column]:
    """Structs (key, sought) of a line of ``size`` characters, for lines of a band of lengths.

    ``wide`` is the line with four bytes per character, which can be cut without counting characters.
    Keys that are only sought, not those of the line's own blocks, have 1 in ``sought``.
    """
    length = F.floor(band * BAND / (edits + 1)).cast("int")
    other = (band != F.floor(size / BAND)).cast("int")
    found = []
    for block in range(edits + 1):
        from_start = block <= edits // 2
        beyond = block if from_start else edits - block
        start = length * block if from_start else size - length * (beyond + 1)
        for moved in range(-beyond, beyond + 1):
            key = F.xxhash64(F.lit(edits), F.lit(block), band, F.substring(wide, 4 * (start + moved) + 1, 4 * length))
            found.append(F.struct(key.alias("key"), (F.lit(1) if moved else other).alias("sought")))
    return found


def _index(firsts: DataFrame, edits: int) -> DataFrame:
    """Keys of lines (id, at, line): id, at, key and ``marks``, the counts of letters above ``sought``."""
    size, band = F.col("size"), F.col("band")
    counts = [F.octet_length("line") - F.octet_length(F.replace("line", F.lit(letter))) for letter in LETTERS]
    marks = sum(F.shiftleft((n % 16).cast("long"), 4 * (i + 1)) for i, n in enumerate(counts))
    bands = F.sequence(F.floor((size - edits) / BAND), F.floor((size + edits) / BAND))
    lines = firsts.withColumn("size", F.length("line")).where(size >= CHARACTERS_PER_EDIT)
    lines = lines.select("id", "at", "size", F.encode("line", "UTF-32").alias("wide"), marks.alias("marks"))
    lines = lines.withColumn("band", F.explode(bands))
    keys = []
    for allowed in range(1, edits + 1):
        # The shorter line of a pair decides how many edits are allowed.
        fits = size >= allowed * CHARACTERS_PER_EDIT
        if allowed < edits:
            fits &= size < (allowed + 1) * CHARACTERS_PER_EDIT + allowed
        keys.append(F.when(fits, F.array(*_keys(F.col("wide"), size, band, allowed))).otherwise(F.array()))
    lines = lines.select("id", "at", "marks", F.inline(F.concat(*keys)))
    return lines.select("id", "at", "key", (F.col("marks") + F.col("sought")).alias("marks"))


def _alike(marks: Column, others: Column, edits: int) -> Column:
    """Whether lines can be within ``edits``, each of which changes two counts by one at most."""
    count = lambda of, i: F.shiftright(of, 4 * i).bitwiseAND(F.lit(15))
    # Remainders lie no further apart, around the circle of 16, than the counts themselves.
    around = lambda i: F.abs((count(marks, i) - count(others, i) + 8).bitwiseAND(F.lit(15)) - 8)
    apart = sum(around(i + 1) for i in range(len(LETTERS)))
    # One sum over both sides, not a condition on one, leaves them equal: the index is made and shuffled once.
    return apart + count(marks, 0) * (2 * edits + 1) <= 2 * edits


def _numbers(places: DataFrame) -> DataFrame:
    return places.groupBy("id").agg(F.collect_set("at").alias("ats"))


def _chosen(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The text of the lines at some places (id, at)."""
    # The one-element array binds the lines, so that a text is split once and not copied to each row.
    pick = lambda lines: F.transform("ats", lambda at: F.struct(at.alias("at"), F.get(lines, at).alias("line")))
    picked = F.flatten(F.transform(F.array(F.split("text", "\n")), pick))
    return docs.join(_numbers(places), "id").select("id", F.inline(picked))


def repeated_lines(docs: DataFrame, edits: int) -> DataFrame:
    """Places (id, at) of lines with an earlier line within ``edits`` edits; docs has id and text."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).where("trim(line) <> ''")
    hashed = lines.select("id", "at", F.xxhash64("line").alias("a"), F.xxhash64("line", F.length("line")).alias("b"))
    groups = hashed.groupBy("a", "b").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("rows"))
    copies = hashed.join(groups.where("rows > 1"), ["a", "b"]).where("struct(id, at) > first").select("id", "at")
    if not edits:
        return copies

    index = _index(_chosen(docs, groups.select("first.*")), edits)
    # Both sides get new names, as only like plans share a shuffle.
    one, other = (index.select(*(F.col(c).alias(f"{c}_{side}") for c in index.columns)) for side in "ab")
    earlier = F.struct("id_a", "at_a") < F.struct("id_b", "at_b")
    alike = _alike(F.col("marks_a"), F.col("marks_b"), edits)
    met = one.join(other, (F.col("key_a") == F.col("key_b")) & earlier & alike)
    place = F.struct("id", "at")
    pairs = met.select(*(F.struct(F.col(f"id_{s}").alias("id"), F.col(f"at_{s}").alias("at")).alias(s) for s in "ab"))
    pairs = tables.cut_lineage(pairs.distinct())

    texts = _chosen(docs, pairs.select("a.*").union(pairs.select("b.*")).distinct())
    one, other = (texts.select(place.alias(side), F.col("line").alias(f"line_{side}")) for side in "ab")
    allowed = F.floor(F.least(F.length("line_a"), F.length("line_b")) / CHARACTERS_PER_EDIT)
    distance = F.levenshtein("line_a", "line_b", edits)
    close = pairs.join(one, "a").join(other, "b").where((distance >= 0) & (distance <= allowed))
    return copies.union(close.select("b.*")).distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2) -> DataFrame:
    """Drop each line that repeats an earlier one; add ``n_lines`` and ``n_removed``.

    Earlier means in a document with a smaller id, or above in the same one. A line repeats another if
    at most ``edits`` characters inserted, deleted or replaced make them equal, and no more than one for
    each CHARACTERS_PER_EDIT of the shorter line. All lines are judged on the input. Blank lines stay. A
    null text has no lines and stays null, as do texts of rows without an id. Ids are expected to be
    unique. Older columns ``n_lines`` and ``n_removed`` are replaced; all others stay.
    """
    docs = docs.drop("n_lines", "n_removed")
    owner, places = unused(docs, "_id", "_gone")
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    gone = _numbers(repeated_lines(plain, edits)).withColumnsRenamed({"id": owner, "ats": places})
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains(places, at))
    return (
        docs.join(gone, F.col(id_col) == F.col(owner), "left")
        .withColumns(
            {
                "n_lines": F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).cast("long"),
                "n_removed": F.coalesce(F.size(places), F.lit(0)).cast("long"),
                text_col: F.when(F.col(places).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")),
            }
        )
        .select(*docs.columns, "n_lines", "n_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents hold."""
    docs = tables.scan(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
