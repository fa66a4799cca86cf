"""Extract the main text of web pages using a wrapper inferred for each host.

Every page contributes to its host's wrapper without being shuffled. Each task infers partial
wrappers from the pages it reads, and these are merged by tree aggregation. This avoids skew, even
when a single host has a third of all pages.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, pmod, regexp_extract, xxhash64

from latchwork.llm.corpus import text_or_empty
from latchwork.llm.html_tree import parse
from latchwork.llm.main_text import select_main_text
from latchwork.llm.workers import Batches, map_batches, split_batches
from latchwork.llm.wrappers import Term, flatten_terms, build_page_wrapper, generalize
from latchwork.plans.hot_keys import skew_join
from latchwork.plans.scratch import materialize

# A task that exceeds these limits flushes its partial wrappers to be merged downstream.
_MAX_HOSTS_IN_MEMORY = 256
_TERMS_IN_MEMORY = 256_000

_MERGE_FAN_IN = 256
_WRAPPER_SCHEMA = "host string, wrapper string"
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in the ``url`` column of ``pages``, with its ``wrapper`` as JSON.

    A wrapper contains every term of every template on its host, however rare. The result can be
    saved and reused for later crawls of the same sites.
    """
    host_pages = _with_host(pages).filter(col("host") != "").select("host", "html")
    wrappers = map_batches(host_pages, _infer_partial_wrappers, _WRAPPER_SCHEMA)
    num_partials = host_pages.rdd.getNumPartitions()
    while True:
        num_partials = max(math.ceil(num_partials / _MERGE_FAN_IN), 1)
        salt = pmod(xxhash64("wrapper"), lit(num_partials))
        shuffled = wrappers.repartition("host", salt).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = map_batches(shuffled, _merge_partial_wrappers, _WRAPPER_SCHEMA)
        if num_partials == 1:
            return materialize(wrappers, "wrappers")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from ``html`` for each input row.

    The text is the article without boilerplate such as menus, notices, ads and comments. Blocks are
    joined by newlines, with whitespace collapsed and character references decoded. The text is
    empty for null, empty and boilerplate-only pages. Long, truncated or malformed pages are parsed
    to the end. A page with no host, or whose host has no wrapper, is analyzed on its own. Null and
    duplicate ids are passed through, and other columns are ignored.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    joined = skew_join(
        _with_host(pages), wrappers, ["host"], "left", spread_by="page_id"
    )
    return map_batches(
        joined, _extract_text_batches, "page_id long, url string, text string"
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias("host"),
        text_or_empty("html").alias("html"),
    )


def _iter_rows(batches: Batches, *names: str) -> Iterator[tuple]:
    for batch in split_batches(batches):
        yield from zip(*(batch[name].to_pylist() for name in names))


def _infer_partial_wrappers(batches: Batches) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches, "host", "html")
    return _generalize_by_host(
        (host, build_page_wrapper(parse(html))) for host, html in pages
    )


def _merge_partial_wrappers(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge partial wrappers into one per host. The input must be sorted by host."""
    host_groups = groupby(_iter_rows(batches, "host", "wrapper"), key=itemgetter(0))
    return _generalize_by_host(
        (host, reduce(generalize, (_deserialize_wrapper(text) for _, text in rows)))
        for host, rows in host_groups
    )


def _generalize_by_host(
    host_terms: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    """Merge each host's terms into one wrapper, or several if a memory limit forces a flush."""
    wrappers: dict[str, Term] = {}
    term_count = 0
    for host, term in host_terms:
        # Most terms merge with earlier ones, so the running total only triggers an exact recount.
        if is_full := term_count > _TERMS_IN_MEMORY:
            term_count = sum(
                len(flatten_terms(wrapper)) for wrapper in wrappers.values()
            )
            is_full = 2 * term_count > _TERMS_IN_MEMORY
        if is_full or (host not in wrappers and len(wrappers) == _MAX_HOSTS_IN_MEMORY):
            yield _to_record_batch(wrappers)
            wrappers, term_count = {}, 0
        term_count += len(flatten_terms(term))
        wrappers[host] = generalize(wrappers[host], term) if host in wrappers else term
    if wrappers:
        yield _to_record_batch(wrappers)


def _deserialize_wrapper(wrapper: str) -> Term:
    return Term.from_plain(json.loads(wrapper))


def _to_record_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    serialized = [
        json.dumps(term.to_plain(), separators=(",", ":")) for term in wrappers.values()
    ]
    return pa.record_batch({"host": list(wrappers), "wrapper": serialized})


def _extract_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = []
        for html, wrapper in _iter_rows([batch], "html", "wrapper"):
            page = build_page_wrapper(parse(html), keep_blocks=True)
            if wrapper:
                page = generalize(_deserialize_wrapper(wrapper), page)
            texts.append(select_main_text(page))
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
