"""Tests for connected components and tiled comparison against pure-Python reference results."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from modelyard.llm import tiles
from modelyard.llm.components import connected_components
from modelyard.session import setting
from modelyard.workspace import materialize
from tests.llm.made_up import least_reachable
from tests.support import assert_rows, table


def test_chain_star_and_isolated_pair_each_form_one_component(spark, as_if_huge):
    chain = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(470, 530)),
        (-5, 900),
        (900, -5),
    ]
    df = table(
        spark, [*edges, (7, None), (None, None), (600, 600)], "a bigint, b bigint"
    )
    expected = least_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(df, materialize)
    assert_rows(actual, [entry for entry in expected.items() if entry[0] != entry[1]])


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(
        table(spark, [], "a bigint, b bigint"), materialize
    ).isEmpty()


def test_compares_each_lead_member_pair_once_in_bounded_tiles(spark):
    def emit_pairs(batch, tile_indices):
        ids = batch["id"].to_pylist()
        for leads, members in tile_indices:
            pairs = [
                (ids[a], ids[b], len(leads) + len(members))
                for a in leads
                for b in members
            ]
            yield pa.record_batch(
                list(map(list, zip(*pairs))), ["lead", "member", "size"]
            )

    bucket_columns = {"bucket": F.lit(1), "n_leads": F.lit(34), "n_members": F.lit(100)}
    members = spark.range(100).withColumns(
        {**bucket_columns, "is_lead": F.col("id") % 3 == 0}
    )
    schema = "lead long, member long, size long"
    pairs_df = tiles.compare_in_tiles(
        members, emit_pairs, schema, F.lit(tiles.BLOCK_BYTES / 8)
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        rows = pairs_df.collect()
    expected = Counter(
        (lead, member) for lead in range(0, 100, 3) for member in range(100)
    )
    assert Counter(row[:2] for row in rows) == expected
    assert max(row.size for row in rows) < 32
