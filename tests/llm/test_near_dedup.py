"""Tests for BagMinHash estimates and near-duplicate classes against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from tests.llm.support import CONFLICTING_COLUMNS, make_documents, make_df, prose, words
from wellbook.llm import near_dedup, queries
from wellbook.llm.bag_minhash import Bags
from wellbook.llm.corpus import read_table
from wellbook.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from wellbook.llm.text import Texts


def bag(text):
    tokens = (text or "").lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def weighted_jaccard(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (a.total() + b.total() - overlap) if overlap else 0


def brute_force_classes(rows):
    bags = {
        doc_id: Counter({hash(k): n for k, n in bag(text).items()})
        for doc_id, text in rows
    }
    classes = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        if classes[a] != classes[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            low, high = sorted([classes[a], classes[b]])
            classes = {
                doc_id: low if class_id == high else class_id
                for doc_id, class_id in classes.items()
            }
    return classes


def collect_class_ids(df):
    return {row.doc_id: row.class_id for row in df.collect()}


@pytest.mark.parametrize("a, b", [(1, 1), (1, 2), (3, 4), (5, 40), (700, 1000)])
def test_signatures_estimate_weighted_jaccard_without_bias(a, b):
    texts = [
        f"{'p q r s t ' * repeats}{prose(12, 0)} {prose(3, repeats)}"
        for repeats in (a, b)
    ]
    bags = Bags.of(Texts(texts), 5)
    signature_a, signature_b = bags.signatures(8000)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        weighted_jaccard(*map(bag, texts)), abs=0.02
    )
    assert bags.overlaps()[0, 1] == (bag(texts[0]) & bag(texts[1])).total()


def test_signature_is_independent_of_other_texts_in_batch():
    single = Bags.of(Texts(["only three words"]), 5).signatures(64)
    batched = Bags.of(
        Texts([prose(90, 1), "Only three\nwords", "", "more"]), 5
    ).signatures(64)
    assert np.array_equal(single[0], batched[1])


def make_edge_case_corpus():
    """Build rows of mutated variants, boilerplate-heavy texts, and null, short or repetitive texts."""
    rng, variants = random.Random(0), [words(110, 0)]
    for _ in range(120):
        mutated = list(rng.choice(variants))
        for position in rng.sample(range(110), rng.choice([0, 1, 1, 2, 3, 4])):
            mutated[position] = f"new{rng.random()}"
        variants.append(mutated)
    texts = [" ".join(variant) for variant in variants]
    texts += [
        f"{prose(100, 1)} {prose(rng.choice([5, 12, 30, 40]), n)}" for n in range(2, 90)
    ]
    texts += [
        None,
        "",
        " \n",
        "a b",
        "A  b",
        "a b c",
        "la " * 104,
        "la " * 84,
        "la " * 60,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "near", [NearDedupConfig(), NearDedupConfig(block_docs=4, fan_out=3)]
)
def test_classes_match_brute_force(near):
    rows = make_edge_case_corpus()
    assert collect_class_ids(
        near_duplicate_classes(make_documents(rows), near)
    ) == brute_force_classes(rows)


def test_tiles_are_bounded_and_pair_each_probe_with_every_member():
    rows = [(7, doc_id, 100, doc_id < 30) for doc_id in range(600)]
    members = make_df(rows, "group long, doc_id long, bytes long, is_probe boolean")
    tiles = near_dedup._tiles(members, NearDedupConfig(block_docs=20)).groupBy("tile")
    tiles = [set(row[1]) for row in tiles.agg(collect_list("doc_id")).collect()]
    assert max(map(len, tiles)) < 70 and sum(map(len, tiles)) < 4 * len(rows)
    for probe in range(30):
        assert len(set().union(*[tile for tile in tiles if probe in tile])) == 600


def test_large_group_pivot_is_replicated_to_tiles_with_bounded_fan_out():
    config = NearDedupConfig(block_docs=10, fan_out=8)
    rows = [(7, doc_id, 100, doc_id == 0) for doc_id in range(600)]
    members = make_df(rows, "group long, doc_id long, bytes long, is_probe boolean")
    texts = make_df(
        [(doc_id, str(doc_id)) for doc_id in range(600)], "doc_id long, text string"
    )
    joined_rows = near_dedup._join_tile_texts(
        near_dedup._tiles(members, config), texts, config
    ).collect()
    assert Counter(row.text for row in joined_rows) == {
        str(doc_id): 1 for doc_id in range(600)
    } | {"0": 60}
    assert (
        max(Counter((row.doc_id, row.relay) for row in joined_rows).values())
        == config.fan_out
    )


def test_variants_matching_only_their_original_are_resolved_in_pivot_pass():
    original = words(400, 0)
    rng = random.Random(0)
    rows = []
    for doc_id in range(300):
        edited = set(rng.sample(range(400), 7))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{doc_id}" if i in edited else w for i, w in enumerate(original)
                ),
            )
        )
    original_tiles = near_dedup._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    docs = make_documents([*rows, (999, " ".join(original))])
    with patch.object(near_dedup, "_tiles", spy_tiles):
        classes = collect_class_ids(
            near_duplicate_classes(docs, NearDedupConfig(block_docs=20))
        )
    assert set(classes.values()) == {0} and tile_row_counts[1] == 0


def make_templated_documents(num_docs):
    """Yield documents from one template with eight fields, each taking one of forty values."""
    template = words(200, 0)
    rng = random.Random(num_docs)
    for doc_id in range(num_docs):
        tokens = [
            f"{i}-{rng.randrange(40)}" if i % 25 == 12 else w
            for i, w in enumerate(template)
        ]
        yield doc_id, " ".join(tokens)


def test_tile_rows_scale_linearly_for_templated_documents():
    original_tiles = near_dedup._tiles
    tile_row_counts = Counter()

    def spy_tiles(*args):
        tile_row_counts[num_docs] += original_tiles(*args).count()
        return original_tiles(*args)

    with patch.object(near_dedup, "_tiles", spy_tiles):
        for num_docs in (4000, 1000):
            classes = collect_class_ids(
                near_duplicate_classes(
                    make_documents(make_templated_documents(num_docs))
                )
            )
    assert classes == brute_force_classes(make_templated_documents(1000))
    assert tile_row_counts[4000] < min(4.4 * tile_row_counts[1000], 8 * 4000)


def test_drop_near_duplicates_keeps_one_row_per_class():
    text, long_text = prose(100, 1), prose(150_000, 2)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (6, long_text),
        (7, f"x {long_text}"),
    ]
    deduped_df = drop_near_duplicates(make_documents([*rows, (8, None)]))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [5, None, 6, 8]
    )
    assert drop_near_duplicates(make_documents([])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_class_ids(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_classes(rows)


def test_tile_assignments_are_computed_only_once(spark):
    config = NearDedupConfig(block_docs=10, fan_out=8)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    rows = [(7, doc_id, 100, doc_id == 0) for doc_id in range(200)]
    members = make_df(rows, "group long, doc_id long, bytes long, is_probe boolean")
    texts = make_df(
        [(doc_id, str(doc_id)) for doc_id in range(200)], "doc_id long, text string"
    )
    tiles = near_dedup._tiles(members, config)
    joined_df = near_dedup._join_tile_texts(
        tiles.mapInArrow(count_rows, tiles.schema), texts, config
    )
    assert len(joined_df.collect()) == row_counter.value == 219
