"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages with adjacent paths on the same host almost always share a template. Their text lines are
aligned by longest common subsequence (LCS), and the shared lines are treated as boilerplate.
Only line hashes are sorted and compared, and large hosts are partitioned into slices to do so.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.articles import extract_article_lines
from modelyard.llm.markup import extract_page_lines
from modelyard.llm.texts import map_texts, iter_utf8_texts
from modelyard.llm.urls import host_of, path_of
from modelyard.operators.joins import null_safe_join, salted_join
from modelyard.operators.ordering import with_neighbours
from modelyard.workspace import materialize, scratch_tables

PAGES_PER_SLICE = 64

# LCS tables with more cells than this are split in half first to bound memory usage.
_MAX_CELLS = 1 << 24


def _lcs_bit_rows(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the LCS table rows as bit vectors, with a zero bit where the LCS length increases.

    See Hyyro, "Bit-parallel LCS-length Computation Revisited" (2004).
    """
    match_masks = defaultdict(int)
    for position, line in enumerate(left):
        match_masks[line] |= 1 << position
    rows = [(1 << len(left)) - 1]
    for line in right:
        matches = rows[-1] & match_masks.get(line, 0)
        rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & rows[0])
    return rows


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``right`` and each prefix of ``left``."""
    row = np.zeros(len(left) + 1, np.int32)
    for line in right:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (left == line)), out=row[1:]
        )
    return row


def common_lines(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the positions in ``left`` of an LCS of two pages' line hashes."""
    common = set(left.tolist()).intersection(right.tolist())
    if not common:
        return []
    positions = np.flatnonzero([line in common for line in left.tolist()])
    left, right = left[positions], right[[line in common for line in right.tolist()]]
    if np.array_equal(left, right):
        return positions.tolist()
    if len(left) * len(right) > _MAX_CELLS and len(right) > 1:
        top, bottom = np.array_split(right, 2)
        split = np.argmax(
            _lcs_prefix_lengths(left, top)
            + _lcs_prefix_lengths(left[::-1], bottom[::-1])[::-1]
        )
        bottom_matches = (
            split + position for position in common_lines(left[split:], bottom)
        )
        return positions[[*common_lines(left[:split], top), *bottom_matches]].tolist()
    bit_rows = _lcs_bit_rows(left.tolist(), right.tolist())
    matches = []
    column, row = len(left), len(right)
    while column and row:
        if left[column - 1] == right[row - 1]:
            column, row = column - 1, row - 1
            matches.append(column)
        elif bit_rows[row] >> (column - 1) & 1:
            column -= 1
        else:
            row -= 1
    return positions[matches[::-1]].tolist()


def _hash_lines(page: bytes) -> bytes:
    lines = extract_page_lines(page.decode(errors="replace"))
    return b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in lines)


def _find_shared_lines_batch(pages: pa.Array, neighbours: pa.Array) -> pa.Array:
    """Return the positions of the lines that each page shares with each of its neighbours.

    A neighbour that matches every line is skipped, as a duplicate cannot identify boilerplate.
    """
    results = []
    for page_hashes, neighbour_hashes in zip(pages.to_pylist(), neighbours.to_pylist()):
        left = np.frombuffer(page_hashes, np.uint64)
        shared = (
            common_lines(left, np.frombuffer(right, np.uint64))
            for right in neighbour_hashes
        )
        results.append(
            [positions for positions in shared if len(positions) < len(left)]
        )
    return pa.array(results, pa.list_(pa.list_(pa.int32())))


def _extract_text_batch(pages: pa.Array, shared: pa.Array) -> pa.Array:
    articles = (
        extract_article_lines(
            extract_page_lines(page.decode(errors="replace")), positions or []
        )
        for page, positions in zip(iter_utf8_texts(pages), shared.to_pylist())
    )
    return pa.array(map("\n".join, articles), pa.string())


def _row_fingerprint() -> Column:
    return F.xxhash64("page_id", "url", F.lit(""), "html").alias("version")


def _find_shared_lines(pages: DataFrame) -> DataFrame:
    """Return the shared line positions per neighbour for each page that has any.

    Pages with the same article must not be neighbours. Duplicates within a host are therefore
    compared once, at their first path in sort order, and each path is represented by one version.
    """
    parsed = pages.select(
        "page_id",
        _row_fingerprint(),
        host_of("url").alias("host"),
        path_of("url").alias("path"),
        map_texts(_hash_lines, "html", "binary").alias("lines"),
    ).withColumn("outline", F.xxhash64("host", "lines"))
    with scratch_tables(pages.sparkSession) as save:
        parsed = save(parsed.filter("host IS NOT NULL")).filter("length(lines) > 0")
        aggs = F.min("path").alias("path"), F.any_value("lines").alias("lines")
        deduplicated = save(parsed.groupBy("host", "outline").agg(*aggs))
        paths = deduplicated.groupBy("host", "path").agg(
            F.min_by("lines", "outline").alias("lines")
        )
        adjacent = with_neighbours(
            save(paths),
            ["lines"],
            by=["host"],
            order_by=["path"],
            slice_rows=PAGES_PER_SLICE,
        )
        neighbour_lines = F.array_compact(
            F.array("previous.lines", "next.lines")
        ).alias("others")
        neighbours = save(adjacent.select("host", "path", neighbour_lines))
        shared = F.arrow_udf(_find_shared_lines_batch, "array<array<int>>")(
            "lines", "others"
        ).alias("shared")
        aligned = salted_join(deduplicated, neighbours, ["host", "path"]).select(
            "outline", shared
        )
        boilerplate = save(aligned).filter(F.size(F.flatten("shared")) > 0)
        page_keys = parsed.select("page_id", "version", "outline")
        joined = salted_join(page_keys, boilerplate, ["outline"])
        return materialize(
            joined.filter("shared IS NOT NULL").drop("outline").distinct()
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML yields an empty text, and HTML is never truncated. A page
    without a host or without neighbours is extracted using only its own markup. Duplicate rows
    and URLs each get an output row, ids may be null, and other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    fingerprinted = pages.select("*", _row_fingerprint())
    joined = null_safe_join(
        fingerprinted, _find_shared_lines(pages), ["page_id", "version"]
    )
    text = F.arrow_udf(_extract_text_batch, "string")("html", "shared")
    return joined.select("page_id", "url", text.alias("text"))
