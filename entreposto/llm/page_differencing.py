"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages whose paths sort next to each other on a host nearly always share a template. Their lines are
aligned, and the common ones are removed as boilerplate. Diffing cannot detect dynamic content, such
as adverts and comments, so that is removed based on the markup.

Pages are compared by their outlines: the hashes and lengths of their lines. Outlines are
range-partitioned by host and path, so a large host is spread over many tasks. Each range also gets
the nearest outlines beyond its boundaries, one per run of near-duplicates. Page text is shuffled
only once, to join it with the diffs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    spark_partition_id,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from entreposto.llm.alignment import common_subsequence
from entreposto.llm.batches import rows_to_batches, batches_to_rows
from entreposto.llm.columns import null_to_empty, url_host, url_path
from entreposto.llm.page_lines import extract_page_lines
from entreposto.operators.joins import lookup
from entreposto.scratch import materialize

_SORT_COLUMNS = ("host", "path", "tie")
_KEY_FIELDS = {"tie": pa.int64(), "digest": pa.int64()}
_OUTLINE_FIELDS = _KEY_FIELDS | {
    "range": pa.int32(),
    "host": pa.string(),
    "path": pa.string(),
    "page_id": pa.int64(),
    "title": pa.binary(),
    "hashes": pa.binary(),
    "lengths": pa.binary(),
    "declared": pa.binary(),
}
_OUTLINES_SCHEMA = pa.schema(_OUTLINE_FIELDS)
_PAGE_STACKS_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "step": pa.int32(),
        "trail": pa.list_(pa.struct(_OUTLINE_FIELDS | {"folders": pa.int32()})),
    }
)
_DIFFS_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {
        "host": pa.string(),
        "is_open": pa.bool_(),
        "stays": pa.list_(pa.bool_()),
        "compared_with": pa.list_(pa.int64()),
        "shared_lines": pa.int32(),
        "deleted_lines": pa.int32(),
    }
)
_LINES_SCHEMA = pa.schema(
    _KEY_FIELDS | {"page_id": pa.int64(), "url": pa.string(), "lines": pa.string()}
)
# A neighbour with the same title and more than this fraction of the page's text is a near-duplicate.
_NEAR_DUPLICATE_THRESHOLD = 0.8
# Maximum runs passed across a range boundary. If a page needs more, its whole host is reprocessed
# in a single partition.
_MAX_BOUNDARY_RUNS = 4

# Outlines visited by a scan, one per run of near-duplicates, with the nearest last. A leading None
# marks a truncated stack.
_PageStack = list[dict | None]
# The initial stack of each scan, keyed by range, host and step (1 forward, -1 backward).
_BoundaryStacks = dict[tuple[int, str, int], _PageStack]
_RangeBounds = list[tuple[tuple, tuple]]


def extract_main_text(pages: DataFrame, *, trust_articles: bool = True) -> DataFrame:
    """Extract the main text of ``pages`` (``page_id``, ``url``, ``html``), joining blocks with spaces.

    Near-duplicates reveal nothing about a page's template, so a run of them, however long, counts as
    one page. Each page is compared with the previous or next distinct page on its host, whichever
    shares more URL folders with it. On a tie it is compared with both, and only lines found in both
    are removed. With ``trust_articles``, the paragraphs of an ``<article>`` are kept even if shared,
    since two articles may quote the same line.

    Returns one row per input row: ``page_id``, ``url``, ``text``, the ids it was ``compared_with``
    and the counts of ``shared_lines`` and ``deleted_lines``. HTML is never truncated, and null or
    empty HTML gives empty text. Invalid UTF-8 bytes become U+FFFD. A page with no host, or whose host
    has only its near-duplicates, is cleaned using markup alone. Equal paths are ordered by id, with
    null as 0. Duplicate rows are all returned and count as one run. Other columns are ignored, and
    empty input gives empty output.
    """
    keyed_pages = pages.select(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        coalesce("page_id", lit(0)).cast("long").alias("tie"),
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        make_valid_utf8(null_to_empty("html")).alias("html"),
    ).withColumn("digest", xxhash64("page_id", "url", "html"))
    diffs = _compute_page_diffs(keyed_pages, trust_articles).drop("host", "is_open")
    # Parse the HTML a second time to avoid materializing all of its text.
    lines = keyed_pages.mapInArrow(_split_into_lines, from_arrow_schema(_LINES_SCHEMA))
    content_lines = F.filter(split("lines", "\n"), lambda _, index: get("stays", index))
    text = array_join(content_lines, " ").alias("text")
    return lookup(lines, diffs, list(_KEY_FIELDS)).select(
        "page_id", "url", text, "compared_with", "shared_lines", "deleted_lines"
    )


def _compute_page_diffs(keyed_pages: DataFrame, trust_articles: bool) -> DataFrame:
    """For each distinct page, return the neighbours it was compared with and the lines to keep."""
    bounds = _range_bounds(keyed_pages)
    outline_fn = partial(_build_outlines, [min_key for min_key, _ in bounds])
    outlines = materialize(
        keyed_pages.mapInArrow(outline_fn, from_arrow_schema(_OUTLINES_SCHEMA))
    )

    def diff_outlines(sorted_outlines: DataFrame, lent: _BoundaryStacks) -> DataFrame:
        diff_fn = partial(_diff_partition, lent, trust_articles)
        return materialize(
            sorted_outlines.mapInArrow(diff_fn, from_arrow_schema(_DIFFS_SCHEMA))
        )

    partitioned = outlines.repartitionById(max(1, len(bounds)), "range")
    partitioned = partitioned.sortWithinPartitions(*_SORT_COLUMNS, "digest")
    diffs = diff_outlines(partitioned, _compute_boundary_stacks(partitioned, bounds))
    unresolved_hosts = diffs.where("is_open").select("host").distinct()
    if unresolved_hosts.isEmpty():
        return diffs
    host_outlines = outlines.join(unresolved_hosts, "host", "left_semi").withColumn(
        "range", lit(0)
    )
    recomputed = diff_outlines(
        host_outlines.repartition("host").sortWithinPartitions(
            *_SORT_COLUMNS, "digest"
        ),
        {},
    )
    return diffs.join(unresolved_hosts, "host", "left_anti").unionByName(recomputed)


def _range_bounds(keyed_pages: DataFrame) -> _RangeBounds:
    """Return the min and max key of each range (one per shuffle partition), without reading HTML."""
    n_partitions = int(
        keyed_pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys = keyed_pages.select(struct(*_SORT_COLUMNS).alias("key")).repartitionByRange(
        n_partitions, "key"
    )
    bounds = (
        keys.groupBy(spark_partition_id()).agg(F.min("key"), F.max("key")).collect()
    )
    return sorted((tuple(min_key), tuple(max_key)) for _, min_key, max_key in bounds)


def _split_into_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        page | {"lines": "\n".join(extract_page_lines(page["html"]).lines)}
        for page in batches_to_rows(batches)
    )
    return rows_to_batches(rows, _LINES_SCHEMA)


def _build_outlines(
    firsts: list[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_outline(page: dict) -> dict:
        title, lines, article_flags = extract_page_lines(page.pop("html"))
        return page | {
            "range": bisect_right(firsts, itemgetter(*_SORT_COLUMNS)(page)) - 1,
            "title": xxhash.xxh64_digest(title.encode()) if title else b"",
            "hashes": b"".join(xxhash.xxh64_digest(line.encode()) for line in lines),
            "lengths": np.fromiter(map(len, lines), "<i4").tobytes(),
            "declared": bytes(article_flags),
        }

    return rows_to_batches(
        map(build_outline, batches_to_rows(batches)), _OUTLINES_SCHEMA
    )


def _group_by_range_and_host(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, list[dict]]]:
    """Yield each range and host with its deduplicated outlines, in order."""
    for (range_id, host), pages in groupby(
        batches_to_rows(batches), itemgetter("range", "host")
    ):
        yield range_id, host, [
            next(duplicates)
            for _, duplicates in groupby(pages, itemgetter(*_KEY_FIELDS))
        ]


def _find_distinct_neighbours(
    pages: Iterable[dict], stack: _PageStack
) -> list[_PageStack]:
    """Push ``pages`` onto ``stack`` and return each page's nearest non-duplicate entry, if any."""
    neighbours = []
    for page in pages:
        _record_shared_folders(stack, page["path"])
        _pop_near_duplicates(stack, page)
        neighbours.append(stack[-1:])
        stack.append(page)
    return neighbours


def _record_shared_folders(stack: _PageStack, next_path: str) -> None:
    """Record the shared folder count at run boundaries, so all pages in a run pick the same side."""
    if stack:
        shared_folders = commonprefix(
            [path.split("/")[:-1] for path in (stack[-1]["path"], next_path)]
        )
        stack[-1] = stack[-1] | {"folders": len(shared_folders)}


def _pop_near_duplicates(stack: _PageStack, page: dict) -> None:
    while stack and stack[-1] and _is_near_duplicate(page, stack[-1]):
        stack.pop()


def _truncate_stack(stack: _PageStack) -> _PageStack:
    return (
        [None, *stack[-_MAX_BOUNDARY_RUNS:]]
        if len(stack) > _MAX_BOUNDARY_RUNS
        else stack
    )


def _compute_boundary_stacks(
    sorted_outlines: DataFrame, bounds: _RangeBounds
) -> _BoundaryStacks:
    """For hosts that span ranges, compute the truncated stack that each range's scan starts from."""

    def compute_final_stacks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for range_id, host, pages in _group_by_range_and_host(batches):
            for step in (1, -1):
                if host and 0 <= range_id + step < len(bounds):
                    next_host, _, _ = bounds[range_id + step][::step][0]
                    if next_host == host:
                        _find_distinct_neighbours(pages[::step], stack := [])
                        yield {
                            "range": range_id,
                            "step": step,
                            "trail": _truncate_stack(stack),
                        }

    final_stacks = sorted_outlines.mapInArrow(
        lambda batches: rows_to_batches(
            compute_final_stacks(batches), _PAGE_STACKS_SCHEMA
        ),
        from_arrow_schema(_PAGE_STACKS_SCHEMA),
    )
    boundary_stacks: _BoundaryStacks = {}
    for range_id, step, stack_rows in sorted(
        final_stacks.collect(), key=lambda row: row["range"] * row["step"]
    ):
        stack = [page and page.asDict() for page in stack_rows]
        host = stack[-1]["host"]
        if stack[0] and (
            initial_stack := list(boundary_stacks.get((range_id, host, step), []))
        ):
            _, first_path, _ = bounds[range_id][::step][0]
            _record_shared_folders(initial_stack, first_path)
            _pop_near_duplicates(initial_stack, stack[0])
            stack = _truncate_stack(initial_stack + stack)
        boundary_stacks[range_id + step, host, step] = stack
    return boundary_stacks


def _diff_partition(
    lent: _BoundaryStacks, trust_articles: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_neighbours(
        range_id: int, host: str, pages: list[dict], step: int
    ) -> list[_PageStack]:
        if not host:
            return [[]] * len(pages)
        return _find_distinct_neighbours(
            pages[::step], list(lent.get((range_id, host, step), []))
        )[::step]

    diffs = (
        _outcome(page, preceding + following, trust_articles)
        for range_id, host, pages in _group_by_range_and_host(batches)
        for page, preceding, following in zip(
            pages, *(find_neighbours(range_id, host, pages, step) for step in (1, -1))
        )
    )
    return rows_to_batches(diffs, _DIFFS_SCHEMA)


def _outcome(page: dict, neighbours: _PageStack, trust_articles: bool) -> dict:
    max_shared_folders = max(
        (other["folders"] for other in neighbours if other), default=0
    )
    nearest = [
        other
        for other in neighbours
        if other and other["folders"] == max_shared_folders
    ]
    shared_lines = (
        set.intersection(*(_find_common_lines(page, other) for other in nearest))
        if nearest
        else set()
    )
    deleted_lines = {
        index
        for index in shared_lines
        if not (trust_articles and page["declared"][index])
    }
    return page | {
        "is_open": None in neighbours,
        "stays": [index not in deleted_lines for index in range(len(page["declared"]))],
        "compared_with": [other["page_id"] for other in nearest],
        "shared_lines": len(shared_lines),
        "deleted_lines": len(deleted_lines),
    }


def _find_common_lines(page: dict, other: dict) -> set[int]:
    hashes = (
        np.frombuffer(outline["hashes"], "<i8").tolist() for outline in (page, other)
    )
    return common_subsequence(*hashes)


def _is_near_duplicate(page: dict, other: dict) -> bool:
    if page["hashes"] == other["hashes"]:
        return True
    if not page["title"] or page["title"] != other["title"]:
        return False
    lengths = np.frombuffer(page["lengths"], "<i4").tolist()
    return (
        sum(lengths[index] for index in _find_common_lines(page, other))
        / max(1, sum(lengths))
        > _NEAR_DUPLICATE_THRESHOLD
    )
