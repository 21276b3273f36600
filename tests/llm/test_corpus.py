"""Corpus jobs against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from walkshed.llm import quality, sharding
from walkshed.llm.decontamination import benchmark_matches
from walkshed.llm.fingerprints import compare_with_edits, fingerprint, likeness
from walkshed.llm.licenses import license_scan
from walkshed.llm.lines import remove_repeated_lines
from walkshed.llm.near_duplicates import near_duplicates, parity_map
from walkshed.llm.packing import Limits, Packer, pack_texts, tokenizer_file
from walkshed.llm.passages import COVERS, remove_repeated_passages
from walkshed.llm.quality import document_quality, labelled, score_quality
from walkshed.llm.sharding import with_shard
from walkshed.llm.token_files import document_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Nulls, empty and blank texts, words beyond ASCII, and one long text.
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "été"), (904, "été"), (905, "wort " * 30_000)]


def table(spark, rows):
    """Documents with columns whose names the jobs use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"id": F.lit("x"), "hash": F.lit(1), "at": F.lit(2), "key": F.lit(3)})


def copies(seed, groups=6, size=5, words=120):
    """Texts in groups of edited copies, and some exact ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    rows = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=words)
        for _ in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 0, 2, 5, 9])):
                text[rng.randrange(words)] = rng.choice(vocabulary)
            rows.append((rng.randrange(10**6) + 1000, " ".join(text)))
    return list(dict(rows).items())


def test_difference_covers_reach_every_offset():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages_equal_brute_force(spark):
    rows, n = copies(1) + ODD, 50
    words = {i: WORD.findall(t or "") for i, t in sorted(rows)}
    first, want = {}, {}
    for i, w in words.items():
        for a in range(len(w) - n + 1):
            first.setdefault(tuple(w[a : a + n]), i)
    for i, w in words.items():
        gone = set()
        for a in range(len(w) - n + 1):
            if first[tuple(w[a : a + n])] < i:
                gone.update(range(a, a + n))
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = remove_repeated_passages(table(spark, rows)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.text) for r in found} == want


def test_near_duplicates_equal_brute_force(spark):
    rows = copies(2) + ODD
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(table(spark, rows), size=2).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), component[i], component[i] == i) for i, s in sets.items()
    }


def test_repeated_lines_with_one_edit(spark):
    line = "a line of more than twenty characters"
    rows = [(1, f"{line}\nshort"), (2, f"{line}s\nshorts\n\nshort"), (3, line.replace("more", "less")), (4, line[1:])]
    found = remove_repeated_lines(table(spark, rows + ODD))
    texts = {r.doc_id: r.text for r in found.collect()}
    assert [texts[i] for i in (1, 2, 3, 4)] == [f"{line}\nshort", "shorts\n", line.replace("more", "less"), ""]
    assert texts[900] is None and texts[903] == "été" and texts[904] == ""
    assert "hash" in found.columns


def distance(a, b):
    """Edit distance by the full table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_repeated_lines_equal_brute_force(spark, edits):
    rng, lines = random.Random(7), []
    for size in [18, 19, 20, 21, 29, 30, 38, 39, 40, 41, 42, 49, 50, 58, 60, 61, 62, 63, 75, 80]:
        base = rng.choices("etaoinshé", k=size)
        for count in [0, 1, 1, 2, 2, 2, 3, 3, 4]:
            line = list(base)
            for _ in range(count):
                at = rng.choice([0, len(line) - 1, rng.randrange(len(line))])
                line[at : at + rng.randrange(2)] = rng.choice(["", "x", "e"])
            lines.append("".join(line))
    rng.shuffle(lines)
    want = []
    for k, line in enumerate(lines):
        near = [x for x in lines[:k] if abs(len(x) - len(line)) <= edits]
        if not any(distance(x, line) <= min(edits, min(len(x), len(line)) // 20) for x in near):
            want.append(line)
    rows = [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    found = remove_repeated_lines(table(spark, rows), edits=edits).orderBy("doc_id").collect()
    assert [line for r in found for line in r.text.split("\n") if line] == want


def test_benchmark_items_are_found_when_edited(spark):
    rows = copies(3, groups=3, size=1, words=40)
    item = rows[0][1]
    edited = item.upper().replace(" ", ", ").split(" ")
    edited[10] = "other"
    leaks = [(1, "some words before " + " ".join(edited) + " and after"), (2, "nothing of it here " * 20)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    found = benchmark_matches(table(spark, leaks + ODD), items).collect()
    assert [(r.id, r.item_id) for r in found] == [(1, 7)] and 0.9 < found[0].score < 1
    assert benchmark_matches(table(spark, leaks), items.limit(0)).count() == 0


def test_benchmark_items_are_found_by_any_words_left(spark):
    items = [[f"{name}{k}" for k in range(30)] for name in "abc"]
    edited = [" ".join("other" if k % 6 == 3 else w for k, w in enumerate(item)) for item in items]
    parted = " ".join(["before"] * 20 + items[2][:15] + ["between"] * 29 + items[2][15:])
    # Item 0 stands only edited, item 1 as one exact copy and many edited ones, item 2 in two halves.
    rows = [(1, edited[0]), (2, " ".join(items[1])), *((i, edited[1]) for i in range(3, 40)), (40, parted)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.id, r.item_id): r.score for r in benchmark_matches(table(spark, rows), benchmark).collect()}
    want = {(1, 0): 0.75, (2, 1): 1.0, **{(i, 1): 0.75 for i in range(3, 40)}, (40, 2): 31 / 60}
    assert found == pytest.approx(want)


def test_license_phrases_and_notices(spark):
    rows = [(1, "x MIT License, mit  license"), (2, "Line\nAll rights, reserved."), (3, "commit licenses")]
    found = {r.id: r for r in license_scan(table(spark, rows + ODD)).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (5, 2, 1, 3)
    assert found[1].base_labels == "mit" and found[2].labels == "all-rights-reserved" and found[2].base_labels == ""
    assert (found[3].n_base, found[3].first_word, found[3].labels, found[900].n_words) == (0, None, "", 0)


def test_license_notices_stand_in_runs_of_words(spark):
    notice = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"
    rows = [(i, "word " * i + notice + " provided" + " word" * 50) for i in range(0, 80, 3)]
    rows += [(100, ("word " * 3000).join(["all ", "rights ", "reserved"])), (101, "all\nrights\nreserved")]
    found = {r.id: (r.labels, r.score) for r in license_scan(table(spark, rows)).collect()}
    assert found == {i: ("bsd", 1.0) for i in range(0, 80, 3)} | {100: ("", 0.0), 101: ("all-rights-reserved", 1.0)}


def test_new_shards_only_take_rows(spark):
    rows = spark.range(3000).withColumn("shard", F.lit("old"))
    seven, eight = ({r.id: r for r in with_shard(rows, "id", n).collect()} for n in (7, 8))
    moved = [i for i in seven if seven[i].shard != eight[i].shard]
    assert {eight[i].shard for i in moved} == {7} and 250 < len(moved) < 500
    for shard in range(8):
        slots = sorted(r.slot for r in eight.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_fingerprints_follow_order_and_edits(spark):
    text = " ".join(t for _, t in copies(4, groups=2, size=1))
    half = len(text) // 2
    same, swapped = fingerprint(text.encode()), fingerprint((text[half:] + text[:half]).encode())
    edited = fingerprint((text[:50] + "#" + text[50:]).encode())
    assert likeness(same, fingerprint(text.encode())) == 1
    assert likeness(same, swapped) < 0.8 < likeness(same, edited)
    rows = sorted(copies(4) + ODD)
    found = {r.id: r for r in compare_with_edits(table(spark, rows)).collect()}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, cut = text or "", len(text or "") // 4
        assert found[i].edited.decode() == text[: len(text) - cut] + (after or "")[:cut]
    assert found[903].fingerprint == found[904].fingerprint


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40)])
def test_packing_places_each_token_once_within_limits(limits):
    rng, packer = random.Random(5), Packer(limits)
    sizes = [rng.choice([1, 5, 30, 200, 3000]) for _ in range(1500)]
    for i, size in enumerate(sizes):
        packer.add(i, size, size // 3)
    packer.finish()
    ends, sequences = dict.fromkeys(range(len(sizes)), 0), {}
    for example, start, size, sequence, offset in sorted(packer.pieces):
        assert start == ends[example] and size > 0
        ends[example] += size
        lost = max(0, start + size - max(start, sizes[example] // 3))
        sequences.setdefault(sequence, []).append((offset, size, lost))
    assert ends == dict(enumerate(sizes))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _, _ in pieces] == [sum(s for _, s, _ in pieces[:k]) for k in range(len(pieces))]
        assert sum(s for _, s, _ in pieces) <= limits.tokens and len(pieces) <= limits.segments
        assert sum(lost for _, _, lost in pieces) <= limits.loss_tokens


def test_packing_keeps_examples_with_more_loss_than_a_sequence():
    packer = Packer(Limits(1024, 256, 256))
    for i in range(3000):
        packer.add(i, 500, 0)
    packer.finish()
    placed = np.zeros(3000, int)
    for example, start, size, _, _ in sorted(packer.pieces):
        assert start == placed[example]
        placed[example] += size
    assert (placed == 500).all()


def test_packed_ids_give_the_texts_back(spark):
    from tokenizers import Tokenizer

    rows = [*copies(6), *ODD, (1, "two  spaces \n and more"), (2, " begins"), (3, "ends ")]
    found = {}
    for r in sorted(pack_texts(table(spark, rows), tokenizer_file()).collect(), key=lambda r: (r.id, r.start)):
        found[r.id] = found.get(r.id, b"") + bytes(r.ids)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(found[i], "<u4").tolist() == ids


def test_documents_in_token_files_across_blocks(spark, scratch):
    ids = [[5, 6, 9, 9, 7, 9], [1] * 23 + [9, 2, 2], [9], []]
    for i, values in enumerate(ids):
        np.array(values, "<u2").tofile(f"{scratch}/{i}.bin")
    for block in (1, 4, 100):
        found = document_tokens(spark, scratch, 9, block=block).collect()
        rows = sorted((r.file[-5], r.document, r.start, r.tokens) for r in found)
        assert rows == [("0", 0, 0, 2), ("0", 1, 3, 0), ("0", 2, 4, 1), ("1", 0, 0, 23), ("1", 1, 24, 2), ("2", 0, 0, 0)]


def test_quality_on_labels_held_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    none = score_quality(table(spark, ODD), labelled(table(spark, ODD), labels.limit(0))).collect()
    assert len(none) == len(ODD) and all(0 <= r.quality_score <= 1 for r in none)


def test_quality_features_of_a_large_batch_need_little_memory():
    # Made-up words: 4 MB of text in one batch.
    batch = pa.RecordBatch.from_pydict({"text": ["two or three " * 400] * 800, "label": [1.0] * 800})
    features = quality._features(np.ones((quality.SLOTS, quality.SIZE), np.float32))
    tracemalloc.start()
    try:
        rows = sum(found.num_rows for found in features(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 800 and peak < 120e6


def test_empty_tables(spark):
    docs = table(spark, [])
    jobs = (remove_repeated_passages, near_duplicates, remove_repeated_lines, license_scan, compare_with_edits)
    assert all(job(docs).count() == 0 for job in jobs)
    assert pack_texts(docs, tokenizer_file()).count() == with_shard(docs, "doc_id", 4).count() == 0


def test_parity_maps_bound_what_differs():
    rng = np.random.default_rng(4)
    for size in (0, 1, 50, 800, 5000):
        one, other = (np.unique(rng.integers(0, 2**63, size).astype(np.uint64)) for _ in range(2))
        other = np.union1d(other[: size // 5], one[size // 7 :])
        bits = sum(int(x).bit_count() for x in (parity_map(one) ^ parity_map(other)).view(np.uint64))
        assert bits <= len(np.setxor1d(one, other))


def chains(seed, words=110):
    """Texts whose neighbours are near copies while the ends of a chain are not."""
    rng = random.Random(seed)
    rows = []
    for chain in range(8):
        text = [f"w{rng.randrange(10**6)}" for _ in range(words)]
        for _ in range(12):
            for _ in range(rng.choice([2, 4, 5, 6, 7])):
                text[rng.randrange(words)] = f"w{rng.randrange(10**6)}"
            rows.append((rng.randrange(10**9) + 1000, " ".join(text)))
    return rows


def test_near_duplicates_in_chains_equal_brute_force(spark):
    rows = chains(3)
    sets = {i: set(zip(t.split(), t.split()[1:])) for i, t in rows}
    component = {i: i for i in sets}
    linked = [(a, b) for a, x in sets.items() for b, y in sets.items() if 100 * len(x & y) >= 80 * len(x | y)]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(table(spark, rows), size=2).collect()
    assert {r.id: r.component_id for r in found} == component
    assert len(set(component.values())) < len(rows)


#: Columns that a caller's table may have and the jobs use themselves.
CLASHING = ["_id", "_gone", "_part", "_row", "_rows", "_start", "_at", "label", "id", "at", "key", "line"]


def test_columns_of_the_same_names_come_back_unchanged(spark):
    rows = [(i, f"a line that all of these texts hold alike\nline number {i} of one text only") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in CLASHING})
    labels = spark.createDataFrame([(0, 1), (2, 0), (3, 1)], "doc_id long, quality int")
    for job in (remove_repeated_lines, lambda d: with_shard(d, "doc_id", 3), lambda d: score_quality(d, labelled(d, labels))):
        found = job(docs).collect()
        assert sorted(r.doc_id for r in found) == list(range(5))
        assert all(r[name] == f"{name}{r.doc_id}" for r in found for name in CLASHING)


def plain_jumps(draws, shards):
    """The shard by a plain loop over draws from 0 to 1, one for each shard number jumped from."""
    shard, ahead = 0, 0
    while ahead < shards:
        shard, ahead = ahead, int((ahead + 1) / draws[ahead])
    return shard


def test_shards_equal_plain_jumps_beyond_the_first_ones(spark, monkeypatch):
    shards = 40
    draw = (F.shiftrightunsigned(F.xxhash64("key", "at"), 33) + 1) / F.lit(float(1 << 31))
    keys = spark.range(300).select(F.col("id").alias("key"))
    drawn = keys.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards).cast("long"))))
    draws = {}
    for r in drawn.select("key", "at", draw.alias("draw")).collect():
        draws.setdefault(r.key, {})[r.at] = r.draw
    for first in (2, 64):
        monkeypatch.setattr(sharding, "JUMPS", first)
        got = keys.select("key", sharding.jump_hash(F.col("key"), shards).alias("shard")).collect()
        assert {r.key: r.shard for r in got} == {k: plain_jumps(d, shards) for k, d in draws.items()}


def test_a_frequent_key_is_numbered_without_gaps(spark):
    rows = spark.range(3000).select(F.lit(None).cast("long").alias("key"), F.col("id").alias("n"))
    rows = rows.union(rows.limit(5)).withColumn("tags", F.create_map(F.lit("a"), "n"))
    found = with_shard(rows, "key", 4, parts=16).collect()
    assert len({r.shard for r in found}) == 1
    assert sorted(r.slot for r in found) == list(range(3005))


def test_fingerprints_of_rows_that_share_an_id(spark):
    rows = [(1, "first text of all"), (2, "b text"), (2, "a text"), (2, "a text"), (3, None)]
    found = compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    order = sorted(rows, key=lambda r: (r[0], r[1] or ""))
    want = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, cut = text or "", len(text or "") // 4
        want.append((i, (text[: len(text) - cut] + (after or "")[:cut]).encode()))
    assert sorted((r.id, bytes(r.edited)) for r in found) == sorted(want)
