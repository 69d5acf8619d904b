"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Each host's pages are hash-partitioned into batches of bounded size, which spreads a skewed host
across many tasks. Each batch infers a wrapper from all of its pages rather than from a sample, so
every page is guaranteed to match its wrapper.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.types import StructType

from sensorlake.llm.article_slots import ArticleExtractor
from sensorlake.llm.html_tokens import parse_html
from sensorlake.llm.text_arrays import each_text
from sensorlake.llm.wrappers import Term, infer_wrapper
from sensorlake.session import register_pickle_by_value
from sensorlake.skew.joins import lookup_join

register_pickle_by_value(__name__)

BATCH_PAGES = 256
BATCH_BYTES = 2**23

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    return F.coalesce(
        F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1), F.lit("")
    )


def _group_into_batches(pages: DataFrame, batch_pages: int) -> GroupedData:
    if batch_pages < 1:
        raise ValueError(f"batch_pages must be at least 1, got {batch_pages}")
    with_host = pages.select(
        "page_id", "url", "html", extract_host(F.col("url")).alias("host")
    )
    weight = F.greatest(F.octet_length("html") / BATCH_BYTES, F.lit(1 / batch_pages))
    large_hosts = (
        with_host.groupBy("host")
        .agg(F.ceil(F.sum(weight)).alias("batches"))
        .where("batches > 1")
    )
    batch_id = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("batches", F.lit(1))
    )
    batched = lookup_join(with_host, large_hosts, ["host"], "left").withColumn(
        "batch", batch_id
    )
    return batched.groupBy("host", "batch")


def _infer_batch_wrapper(batch: pa.Table) -> tuple[pa.Table, Term]:
    """Return the batch, sorted to be independent of shuffle order, and its inferred wrapper."""
    digests = [xxhash.xxh3_64_intdigest(source) for source in each_text(batch["html"])]
    batch = batch.take(sorted(range(len(batch)), key=digests.__getitem__))
    return batch, infer_wrapper(
        [parse_html(source) for source in each_text(batch["html"])]
    )


def infer_wrappers(pages: DataFrame, batch_pages: int = BATCH_PAGES) -> DataFrame:
    """Return the number of ``pages`` and the ``wrapper`` string for each ``host`` and ``batch``."""

    def summarize_batch(batch: pa.Table) -> pa.Table:
        summary = batch.select(["host", "batch"])[:1].append_column(
            "pages", [[len(batch)]]
        )
        return summary.append_column("wrapper", [[str(_infer_batch_wrapper(batch)[1])]])

    schema = "host string, batch long, pages long, wrapper string"
    return _group_into_batches(pages, batch_pages).applyInArrow(summarize_batch, schema)


def extract_main_text(pages: DataFrame, batch_pages: int = BATCH_PAGES) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the article ``text`` from its full ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Blocks are separated by a blank line, and whitespace within a block is collapsed to one space.
    The text is empty if the page is null, empty or has no article. Pages without a URL are treated
    as a single host, duplicate rows are preserved, and other columns are ignored.
    """

    def extract_batch(batch: pa.Table) -> pa.Table:
        batch, wrapper = _infer_batch_wrapper(batch)
        extractor = ArticleExtractor(wrapper)
        texts = ["\n\n".join(extractor.blocks(page)) for page in wrapper.nodes]
        return batch.select(["page_id", "url"]).append_column("text", [texts])

    schema = StructType([*pages.select("page_id", "url").schema]).add("text", "string")
    return _group_into_batches(pages, batch_pages).applyInArrow(extract_batch, schema)
