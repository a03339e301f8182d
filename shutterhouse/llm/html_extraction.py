"""Main-text extraction from web pages, using wrappers (page templates) inferred per host.

Inference shuffles no HTML. Pages are reduced to a token stream and a few statistics per text block,
and identical streams are aggregated before the shuffle. A host's streams are aligned sequentially
within buckets of bounded size (`lane`), and the buckets' wrappers are then aligned with each other,
so a large host is distributed across the cluster. Extraction aligns each page with its host's
wrapper. Small wrappers are joined to every page. For large wrappers, pages are shuffled into
buckets (`lot`) that each share one copy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterhouse.llm import arrays, wrappers
from shutterhouse.llm.corpus import limit_arrow_batch_size, null_to_empty, stored_result
from shutterhouse.llm.html_tokens import TokenizedPage, tokenize
from shutterhouse.llm.main_content import main_blocks
from shutterhouse.llm.wrappers import WrapperMatcher, Term, TextStats
from shutterhouse.operators.skew import prepare_skew_join_lookup
from shutterhouse.workspace import materialize

# Converts the sorted rows of one bucket into the wrappers to align.
TermReader = Callable[[Iterable[tuple]], Iterator[Term]]

_FAN_IN = 64
_WRAPPER_BATCH_SIZE = 256
_SMALL_WRAPPER_BYTES = 64 << 10
_LOT_BYTES = 4 << 20
_BUCKET_WRAPPER_SCHEMA = pa.schema(
    [("host", pa.string()), ("lane", pa.int64()), ("wrapper", pa.string())]
)


def extract_host(url: str | Column) -> Column:
    """Return the ASCII-lowercased host of a URL, or an empty string if it has none."""
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)"
    # Avoid `lower`: its first call stalls all of an executor's tasks to build Unicode case tables.
    host = F.regexp_extract(null_to_empty(url), pattern, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


@stored_result
def infer_wrappers(pages: DataFrame, streams_per_lane: int = 2000) -> DataFrame:
    """Infer one JSON `wrapper` per `host` from all of its `pages` (`url`, `html`).

    A wrapper retains every term and its statistics, regardless of page size or term frequency.
    Pages without a host are skipped.
    """
    host_pages = pages.select(
        extract_host("url").alias("host"), null_to_empty("html").alias("text")
    )
    streams = limit_arrow_batch_size(host_pages.filter("host <> ''")).mapInArrow(
        _aggregate_pages, "host string, tokens string, pages bigint, texts string"
    )
    streams = materialize(
        streams.withColumn("stream", F.xxhash64("tokens")), "token-streams"
    )
    num_buckets = F.ceil(F.count_distinct("stream") / streams_per_lane).alias("lanes")
    bucket_counts = materialize(streams.groupBy("host").agg(num_buckets), "lanes")
    bucketed_streams = streams.join(
        prepare_skew_join_lookup(bucket_counts, "host"), "host"
    ).select(
        "host", F.pmod("stream", "lanes").alias("lane"), "tokens", "pages", "texts"
    )

    def align_per_bucket(
        rows: DataFrame, sort_key: str, read_terms: TermReader
    ) -> DataFrame:
        sorted_rows = rows.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", sort_key
        )
        align_partition = partial(_align_buckets, read_terms=read_terms)
        return sorted_rows.mapInArrow(
            align_partition, "host string, lane bigint, wrapper string"
        )

    aligned = align_per_bucket(bucketed_streams, "tokens", _read_stream_terms)
    max_buckets = bucket_counts.agg(F.max("lanes")).first()[0] or 1
    while max_buckets > 1:
        merged = aligned.withColumn("lane", F.expr(f"lane div {_FAN_IN}"))
        aligned = align_per_bucket(merged, "wrapper", _read_stored_terms)
        max_buckets = -(-max_buckets // _FAN_IN)
    return aligned.drop("lane")


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with the article text of each row in `pages` (`url`, `html`).

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in page order. Wrappers are inferred from `pages` unless `host_wrappers` from an earlier
    crawl is provided. A page without a wrapper falls back to its own markup and text.

    Null pages, empty pages and pages without an article produce an empty string. Duplicate rows
    get identical text, and an existing `text` column is replaced.
    """
    known = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    pages = pages.drop("text")
    is_large = F.octet_length("wrapper") > _SMALL_WRAPPER_BYTES
    large_wrappers = known.filter(is_large).select("host", "wrapper")
    if large_wrappers.isEmpty():
        return _extract_by_page(pages, known)
    host_pages = pages.select(
        extract_host("url").alias("host"), F.struct("*").alias("page")
    )
    other_pages = host_pages.join(large_wrappers.select("host"), "host", "anti").select(
        "page.*"
    )
    return _extract_by_page(other_pages, known.filter(~is_large)).union(
        _extract_by_bucket(host_pages, large_wrappers)
    )


def _extract_by_page(pages: DataFrame, known: DataFrame) -> DataFrame:
    known = known.select(F.struct("host", "wrapper").alias("text"))
    joined = pages.join(known, extract_host("url") == F.col("text.host"), "left")
    extract_udf = F.arrow_udf(_extract_batch, "string")
    return limit_arrow_batch_size(joined).withColumn(
        "text", extract_udf(null_to_empty("html"), "text.wrapper")
    )


def _extract_by_bucket(host_pages: DataFrame, known: DataFrame) -> DataFrame:
    """Extract text per bucket, sorting one copy of the host's wrapper before each bucket's pages.

    Larger wrappers get larger buckets.
    """
    html = null_to_empty("page.html")
    host_bytes = host_pages.groupBy("host").agg(
        F.sum(F.octet_length(html)).alias("bytes")
    )
    bucket_bytes = F.greatest(F.octet_length("wrapper"), F.lit(_LOT_BYTES))
    sizes = host_bytes.join(known.select("host", bucket_bytes.alias("size")), "host")
    bucket_counts = materialize(
        sizes.selectExpr("host", "bytes div size + 1 AS lots"), "lots"
    )
    # Force a shuffle join: wrappers compress so well that Spark would otherwise broadcast them.
    replicated_wrappers = known.join(bucket_counts.hint("shuffle_hash"), "host").select(
        "host", F.expr("explode(sequence(0, lots - 1))").alias("lot"), "wrapper"
    )
    bucketed_pages = host_pages.join(
        prepare_skew_join_lookup(bucket_counts, "host"), "host"
    ).select("host", F.pmod(F.xxhash64(F.to_json("page")), "lots").alias("lot"), "page")
    rows = replicated_wrappers.unionByName(
        bucketed_pages, allowMissingColumns=True
    ).repartition("host", "lot")
    sorted_rows = rows.sortWithinPartitions("host", "lot", F.isnull("wrapper"))
    buckets = limit_arrow_batch_size(
        sorted_rows.select("wrapper", "page", html.alias("text"))
    )
    return buckets.mapInArrow(_extract_buckets, buckets.drop("wrapper").schema).select(
        "page.*", "text"
    )


def _text_stats(page: TokenizedPage) -> list[TextStats]:
    blocks = zip(page.texts, page.link_chars)
    return [
        TextStats(1, len(text), link_chars, crc32(text.encode()))
        for text, link_chars in blocks
    ]


def _aggregate_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the pages of each batch by host and token stream."""
    for batch in batches:
        totals: dict[tuple[str, str], tuple[int, list[TextStats]]] = {}
        for host, html in _iter_rows(arrays.chunk_text_batches([batch])):
            page = tokenize(html)
            key, stats = (host, " ".join(page.tokens)), _text_stats(page)
            count, prev_stats = totals.get(key, (0, None))
            totals[key] = count + 1, (
                list(map(TextStats.plus, stats, prev_stats)) if count else stats
            )
        rows = [
            (*key, count, json.dumps(stats)) for key, (count, stats) in totals.items()
        ]
        yield pa.record_batch(list(zip(*rows)), ["host", "tokens", "pages", "texts"])


def _read_stream_terms(rows: Iterable[tuple]) -> Iterator[Term]:
    """Merge each stream's partial aggregates into one wrapper, independent of page batching."""
    for tokens, partials in groupby(rows, itemgetter(2)):
        total_pages, total_stats = 0, []
        for *_, page_count, stats_json in partials:
            stats = list(map(TextStats._make, json.loads(stats_json)))
            total_pages, total_stats = total_pages + page_count, (
                list(map(TextStats.plus, stats, total_stats)) if total_pages else stats
            )
        yield wrappers.build_literal_wrapper(
            tokens.split(), total_stats, total_pages, numbered=False
        )


def _read_stored_terms(rows: Iterable[tuple]) -> Iterator[Term]:
    return (wrappers.from_json(wrapper_json) for _, _, wrapper_json in rows)


def _align_buckets(
    batches: Iterable[pa.RecordBatch], read_terms: TermReader
) -> Iterator[pa.RecordBatch]:
    bucket_wrappers = (
        (*bucket_key, wrappers.to_json(reduce(wrappers.align, read_terms(rows))))
        for bucket_key, rows in groupby(_iter_rows(batches), itemgetter(0, 1))
    )
    for chunk in batched(bucket_wrappers, _WRAPPER_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), _BUCKET_WRAPPER_SCHEMA)


def _extract_page_text(html: str, matcher: WrapperMatcher | None) -> str:
    page = tokenize(html)
    term = wrappers.build_literal_wrapper(
        page.tokens, _text_stats(page), 1, numbered=True
    )
    matched = matcher.match(term) if matcher else term
    return " ".join([page.texts[block] for block in main_blocks(matched)])


def _read_matcher(stored: str) -> WrapperMatcher:
    return WrapperMatcher(wrappers.from_json(stored))


def _extract_batch(html_pages: pa.Array, stored: pa.Array) -> pa.Array:
    read_matcher = lru_cache(_WRAPPER_BATCH_SIZE)(_read_matcher)

    def extract_text(html: str, wrapper: str | None) -> str:
        return _extract_page_text(html, read_matcher(wrapper) if wrapper else None)

    chunks = (
        list(
            map(
                extract_text,
                html_pages[row_slice].to_pylist(),
                stored[row_slice].to_pylist(),
            )
        )
        for row_slice in arrays.slice_texts(html_pages)
    )
    return pa.concat_arrays([pa.array(chunk, pa.string()) for chunk in chunks])


def _extract_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's text using the closest preceding wrapper row."""
    matcher = None
    for batch in arrays.chunk_text_batches(batches):
        texts = []
        for wrapper, html in _iter_rows([batch.select(["wrapper", "text"])]):
            if wrapper:
                matcher = _read_matcher(wrapper)
            else:
                texts.append(_extract_page_text(html, matcher))
        pages = batch["page"].filter(batch["wrapper"].is_null())
        yield pa.record_batch([pages, pa.array(texts, pa.string())], ["page", "text"])


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
