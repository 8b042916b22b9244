"""Operators that compare documents, against brute force on small rows. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginkit.llm import decontamination, repeated_passages, simhash, spot_signatures

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts, **extra):
    names = "".join(f", {name} string" for name in extra)
    rows = [(i, text, *extra.values()) for i, text in texts]
    return spark.createDataFrame(rows, f"doc_id long, text string{names}")


def components(prints: list[int], radius: int) -> list[int]:
    root = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_masks_cover_every_choice_of_positions():
    masks, pick = simhash.covering_masks(4), random.Random(3)
    for _ in range(2000):
        differing = sum(1 << i for i in pick.sample(range(64), 4))
        assert any(mask & differing == 0 for mask in masks)


@pytest.mark.parametrize("bucket_rows", [4096, 4])
def test_near_duplicates_equal_brute_force(spark, bucket_rows):
    base = prose(1, 300)
    texts = [" ".join(base)] * 3 + [" ".join([*base[:k], "x", *base[k + 1 :]]) for k in range(0, 300, 12)]
    texts += [" ".join(prose(s, 40)) for s in range(20)] + [None, "", " \t", "one", "ONE"]
    docs = table(spark, enumerate(texts), fingerprint="clash", component_id="clash")
    found = sorted(simhash.near_duplicates(docs, 4, 4, bucket_rows).collect())
    prints = [simhash.fingerprint(text, 4) for text in texts]
    assert [r.fingerprint % (1 << 64) for r in found] == prints
    assert [r.component_id for r in found] == components(prints, 4)


def test_one_row_of_each_group_stays(spark):
    same = "a b c d e"
    docs = table(spark, [(5, same), (5, same), (7, same), (9, " ".join(prose(4, 50))), (None, same), (None, None)], root="x")
    kept = simhash.representatives(docs, 4, 4)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 5, 9] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_repeated_windows_equal_brute_force(spark):
    shared, other = prose(2, 40), prose(3, 30)
    texts = {
        3: prose(10, 20) + shared + prose(11, 5),
        1: shared[5:30] + prose(12, 30),
        8: other + shared + other,
        9: other + other[:12],
        4: shared[:12],
        6: [],
    }
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            key = tuple(words[k : k + 13])
            first[key] = min(first.get(key, i), i)
    rows = [(i, "\n ".join(words)) for i, words in texts.items()] + [(7, None), (8, "  ".join(texts[8]))]
    for row in repeated_passages.without_repeats(table(spark, rows, starts="clash", hash="clash")).collect():
        words = texts.get(row.doc_id, [])
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < row.doc_id for p in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for p, w in enumerate(words) if p not in gone)
    assert repeated_passages.without_repeats(table(spark, rows).limit(0)).count() == 0


def test_word_ranges_merge_touching_windows():
    begins, ends = repeated_passages.word_ranges(np.array([30, 2, 3, 15, 2]), 13)
    assert (begins.tolist(), ends.tolist()) == ([2, 30], [28, 43])


def test_passages_are_found_with_replaced_words_and_not_by_chance(spark):
    item, second = prose(5, 40), prose(6, 15)
    swapped = [w if k % 11 else "other" for k, w in enumerate(item)]
    docs = table(
        spark,
        [
            (1, " ".join(prose(20, 50) + item + prose(21, 9))),
            (2, "!! ".join(prose(22, 7) + swapped).upper()),
            (3, " ".join(prose(23, 200))),
            (4, " ".join(item[:8] + prose(24, 30))),
            (5, None),
            (6, " ".join(second)),
            (6, " ".join(second)),
        ],
        words="clash",
        item_id="clash",
    )
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(second)), (3, "short one"), (4, None)], "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (6, 2)]
    clean = decontamination.without_passages(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5] and clean.columns == docs.columns
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


def best_stretch(a: list[str], b: list[str]) -> int:
    best = 0
    for shift in range(-len(b) + 1, len(a)):
        run = 0
        for k, word in enumerate(b):
            if 0 <= k + shift < len(a):
                run = max(0, run + (1 if a[k + shift] == word else -1))
                best = max(best, run)
    return best


def test_passages_equal_brute_force_with_a_fifth_of_the_words_replaced(spark):
    pick = random.Random(9)
    items = {n: prose(100 + n, n) for n in [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, 15, 20, 37, 59]}
    texts = {}
    for n, item in items.items():
        for copy in range(12):
            swapped = [w if copy == 0 or pick.random() > 0.2 else "other" for w in item]
            texts[100 * n + copy] = [f"x{w}" for w in prose(copy, 9)] + swapped + ["end"] * (copy % 3)
    wanted = {
        (d, n): score for d, words in texts.items() for n, item in items.items() if (score := best_stretch(words, item)) >= min(10, n)
    }
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    found = decontamination.find_passages(table(spark, [(d, " ".join(words)) for d, words in texts.items()]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == wanted


@pytest.mark.parametrize("block_rows", [4000, 3])
def test_each_text_meets_the_next_document(spark, monkeypatch, block_rows):
    monkeypatch.setattr(spot_signatures, "BLOCK_ROWS", block_rows)
    ids = random.Random(8).sample(range(-50, 10_000), 30) + [10**12]
    texts = {i: " ".join(prose(i, 1 + abs(i) % 30)) for i in ids} | {ids[0]: None}
    ordered = sorted(ids)
    following = {a: texts[b] or "" for a, b in zip(ordered, ordered[1:] + ordered[:1], strict=True)}
    found = spot_signatures.with_next_text(table(spark, texts.items(), block="clash", lent="clash")).collect()
    assert {r.doc_id: r.next_text for r in found} == following and len(found) == len(ids)
    assert spot_signatures.edit_report(table(spark, texts.items()).limit(0)).count() == 0


def test_fingerprints_of_equal_texts_are_equal_and_near_ones_alike(spark):
    words = [w for pair in zip(prose(1, 80), ["the", "of"] * 40, strict=True) for w in pair]
    texts = [" ".join(words), " ".join(words), " ".join(words[:100] + prose(2, 10)), "", "!"]
    rows = spot_signatures.edit_report(table(spark, enumerate(texts), own="clash")).orderBy("doc_id").collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert rows[0].near_next == 1.0 and 0.4 < rows[1].near_next < 0.9 and rows[2].near_next == 0.0
    assert rows[3].near_edited <= 1.0 and rows[3].fingerprint


def test_the_whole_text_counts_without_common_words(spark):
    start, word = "привет мир", "слово{}".format
    texts = [f"{start} {' '.join(word(k % 90 + shift) for k in range(100))}" for shift in (0, 3, 500)]
    rows = spot_signatures.edit_report(table(spark, enumerate([*texts, "a1 b2 c3 d4", "a1 b2 c3 d5"]))).orderBy("doc_id").collect()
    assert len({r.fingerprint for r in rows}) == 5
    assert rows[0].near_next > 0.8 and rows[1].near_next < 0.1 and rows[3].near_next == 2 / 6


def test_one_changed_word_keeps_texts_alike(spark):
    # Made-up words with few or many of the common words among them.
    for common in (0, 9, 10, 11, 60):
        words = [f"word{i}" for i in range(200 - common)]
        for i in range(common):
            words.insert(i * 200 // common, "the")
        pairs = [(" ".join(words), " ".join([*words[:at], "other", *words[at:]])) for at in range(0, 200, 23)]
        signed = spot_signatures.with_signatures(
            spark.createDataFrame(pairs, "a string, b string"), {"x": F.col("a"), "y": F.col("b")}
        )
        assert all(r.like > 0.9 for r in signed.select(spot_signatures.likeness(F.col("x"), F.col("y")).alias("like")).collect())
