"""Extract article text from web pages using per-host wrapper induction.

Each task pre-aggregates pages with the same layout expression, so only distinct layouts are shuffled,
regardless of host size. Layouts are aligned in sorted order, first per bucket and then per host, which
makes the wrapper independent of input partitioning. Each page is then aligned with its host's wrapper,
and text is extracted from the subtree that holds the prose that varies between the host's pages.

Alignment time is proportional to wrapper length, so a layout that would exceed the size limit starts a
new wrapper. A host's wrappers share slot samples, and each page is aligned with its cluster's wrapper.
"""

from collections.abc import Collection, Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricetide.llm.corpus import with_computed_columns
from pricetide.llm.markup import CONTAINER_TAGS, parse_page
from pricetide.llm.steps import SaveFn, save_result, total, working_tables
from pricetide.llm.text import blocks, strings
from pricetide.llm.wrappers import (
    GROUP,
    MAX_SAMPLED_PAGES,
    MAX_SAMPLED_TEXTS,
    Pattern,
    Slot,
    from_json,
    generalise,
    map_slots,
    hash_name,
    build_page_pattern,
    to_json,
)

MAX_BROADCAST_BYTES = 2**24
_MAX_EXPRESSION_CHARS = 4_000
_LAYOUTS_PER_TASK = 1_000
_SALTS, _BUCKETS = 1_024, 64
_LAYOUTS = "host string, bucket long, expression string, wrapper string, layouts array<long>, is_full boolean"
_SLOTS = "slots array<struct<place: long, texts: array<long>, pages: array<long>>>"
# Default cluster id, used for layouts not listed by any other wrapper of the host.
_MAIN = -1

# Elements whose text belongs to the article even if all of it is a link.
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
# Elements that label the following text, so they are kept inside an <article> even if every page repeats them.
_LABEL_TAGS = frozenset("caption dt h2 h3 h4 h5 h6 th".split())
# Maximum link density of a slot, and the share of prose a container needs with and without article markup.
_MAX_LINK_SHARE = 0.8
_MARKED_SHARE = 0.1
_UNMARKED_SHARE = 0.6


def _extract_host(url: Column) -> Column:
    host = regexp_extract(
        lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return coalesce(host, lit(""))


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        "page_id", url, _extract_host(url).alias("host"), col("html").cast("string")
    )


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """Learn a ``wrapper`` and its readable ``expression`` for each ``host`` and layout ``cluster``.

    Each page of a host contributes to one wrapper. All but the main wrapper list their layout ids in ``layouts``.
    """

    def preaggregate_layouts(batches):
        layouts = {}
        for batch in blocks(batches, "html"):
            for host, page in zip(batch["host"].to_pylist(), strings(batch["html"])):
                pattern = build_page_pattern(parse_page(page)[0])
                layouts.setdefault((host, pattern.expression()), []).append(pattern)
            if sum(map(len, layouts.values())) >= _LAYOUTS_PER_TASK:
                yield _merge_layouts(layouts)
                layouts = {}
        if layouts:
            yield _merge_layouts(layouts)

    layouts = (
        _with_host(pages)
        .filter("host != ''")
        .select("host", "html")
        .mapInArrow(preaggregate_layouts, _LAYOUTS)
    )
    # Every task emits a large host's most common layout, so salt the first aggregation to avoid skew.
    salted_bucket = xxhash64("expression", spark_partition_id() % _SALTS)
    # The final pass merges the last wrapper of each bucket. Full wrappers stay distributed across tasks.
    final_bucket = when(col("is_full"), array_min("layouts")).otherwise(_MAIN)
    for bucket in (
        salted_bucket,
        pmod(xxhash64("expression"), lit(_BUCKETS)),
        final_bucket,
    ):
        partitioned = layouts.withColumn("bucket", bucket).repartition("host", "bucket")
        sorted_layouts = partitioned.sortWithinPartitions(
            "host", "bucket", "expression", "wrapper"
        )
        layouts = sorted_layouts.mapInArrow(_align_layouts, _LAYOUTS)

    with working_tables(pages.sparkSession) as save:
        wrappers = save(layouts.withColumn("cluster", array_min("layouts")))
        if wrappers.filter("is_full").isEmpty():
            wrappers = wrappers.withColumn("main", col("cluster"))
        else:
            largest_cluster = max_by(
                "cluster", struct(size("layouts"), "cluster")
            ).alias("main")
            hosts = save(
                wrappers.groupBy("host").agg(
                    largest_cluster, F.max("is_full").alias("is_split")
                )
            )
            wrappers = _with_shared_slots(save(wrappers.join(hosts, "host")), save)
        is_main = col("cluster") == col("main")
        cluster = when(is_main, _MAIN).otherwise(col("cluster")).alias("cluster")
        layout_ids = when(is_main, array()).otherwise(col("layouts")).alias("layouts")
        return save_result(
            wrappers.select("host", cluster, "expression", "wrapper", layout_ids)
        )


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, with one text block per line.

    Null or empty ``html`` yields empty text. A page whose host is unknown or has no wrapper uses its own
    pattern, and an unseen layout falls back to the host's main wrapper. Duplicate rows get the same text, and
    other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        parsed_wrappers = {
            wrapper_json: from_json(wrapper_json)
            for wrapper_json in batch["wrapper"].unique().drop_null().to_pylist()
        }
        return {
            "text": list(
                map(
                    article_text,
                    strings(batch["html"]),
                    map(parsed_wrappers.get, batch["wrapper"].to_pylist()),
                )
            )
        }

    lookup = _broadcast_if_small(
        wrappers.select("host", "cluster", "wrapper"),
        length("wrapper") + length("host"),
    )
    pages_with_wrapper = _with_cluster(_with_host(pages), wrappers).join(
        lookup, ["host", "cluster"], "left"
    )
    return with_computed_columns(
        pages_with_wrapper,
        extract_batch,
        "text string",
        ["page_id", "url"],
        sized_by="html",
    )


def article_text(page: str, wrapper: Pattern | None = None) -> str:
    """Extract the article text from a single page."""
    root, text_blocks = parse_page(page)
    pattern = build_page_pattern(root)
    article = _find_article(generalise([wrapper, pattern]) if wrapper else pattern)
    block_indices = {
        index for slot in _iter_content_slots(article) for index in slot.blocks
    }
    if block_indices and article.tag == "article":
        last_index = max(block_indices)
        block_indices.update(
            index
            for slot in _iter_slots_in_tags(article, _LABEL_TAGS)
            for index in slot.blocks
            if index < last_index
        )
    return "\n".join(text_blocks[index].text for index in sorted(block_indices))


def _broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    return broadcast(df) if total(df, row_bytes) <= MAX_BROADCAST_BYTES else df


def _with_cluster(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the ``cluster`` of each page's wrapper, parsing only pages whose host has multiple wrappers."""
    secondary_wrappers = wrappers.filter(col("cluster") != _MAIN)
    if secondary_wrappers.isEmpty():
        return pages.withColumn("cluster", lit(_MAIN).cast("long"))

    def hash_layout(page: str, is_split: bool | None) -> int | None:
        return (
            hash_name(build_page_pattern(parse_page(page)[0]).expression())
            if is_split
            else None
        )

    def compute_layout_ids(batch: pa.RecordBatch) -> dict:
        return {
            "layout": list(
                map(hash_layout, strings(batch["html"]), batch["is_split"].to_pylist())
            )
        }

    split_hosts = save_result(
        secondary_wrappers.select("host", lit(True).alias("is_split")).distinct()
    )
    cluster_lookup = secondary_wrappers.select(
        "host", explode("layouts").alias("layout"), "cluster"
    )
    split_hosts, cluster_lookup = (
        _broadcast_if_small(df, length("host") + 16)
        for df in (split_hosts, cluster_lookup)
    )
    pages_with_layout = with_computed_columns(
        pages.join(split_hosts, "host", "left"),
        compute_layout_ids,
        "layout long",
        pages.columns,
        "html",
    )
    return pages_with_layout.join(cluster_lookup, ["host", "layout"], "left").fillna(
        {"cluster": _MAIN}
    )


def _layout_row(
    host: str,
    bucket: int,
    pattern: Pattern,
    layouts: Collection[int],
    is_full: bool = False,
) -> dict:
    row = {
        "host": host,
        "bucket": bucket,
        "expression": pattern.expression(),
        "wrapper": to_json(pattern),
    }
    return row | {"layouts": sorted(layouts), "is_full": is_full}


def _merge_layouts(layouts: dict[tuple[str, str], list[Pattern]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            _layout_row(host, 0, generalise(patterns), [hash_name(expression)])
            for (host, expression), patterns in layouts.items()
        ]
    )


def _align_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted layouts of each host and bucket into wrappers, marking all but the last as full."""
    rows = (row for batch in blocks(batches, "wrapper") for row in batch.to_pylist())
    for (host, bucket), bucket_rows in groupby(
        rows, lambda row: (row["host"], row["bucket"])
    ):
        wrapper, member_ids, max_chars = None, set(), 0
        for expression, layout_rows in groupby(
            bucket_rows, lambda row: row["expression"]
        ):
            parsed_layouts = (
                (from_json(row["wrapper"]), set(row["layouts"])) for row in layout_rows
            )
            layout, layout_ids = reduce(
                lambda left, right: (
                    generalise([left[0], right[0]]),
                    left[1] | right[1],
                ),
                parsed_layouts,
            )
            if (
                wrapper
                and len((merged := generalise([wrapper, layout])).expression())
                <= max_chars
            ):
                wrapper = merged
                member_ids |= layout_ids
                continue
            if wrapper:
                yield pa.RecordBatch.from_pylist(
                    [_layout_row(host, bucket, wrapper, member_ids, is_full=True)]
                )
            # Raise the limit for an already long layout so that its variants can still be merged.
            wrapper = layout
            member_ids = layout_ids
            max_chars = max(_MAX_EXPRESSION_CHARS, 2 * len(expression))
        yield pa.RecordBatch.from_pylist(
            [_layout_row(host, bucket, wrapper, member_ids)]
        )


def _with_shared_slots(wrappers: DataFrame, save: SaveFn) -> DataFrame:
    """Merge slot samples by ``place`` across a host's wrappers, as one may have too few pages to classify a slot."""

    def get_slot_samples(wrapper: str) -> list[tuple]:
        slots = {}
        map_slots(from_json(wrapper), slots.setdefault)
        return [(slot_key, slot.texts, slot.pages) for slot_key, slot in slots.items()]

    def extract_slots(batch: pa.RecordBatch) -> dict:
        return {"slots": list(map(get_slot_samples, batch["wrapper"].to_pylist()))}

    def apply_samples(wrapper: str, samples: list[dict] | None) -> str:
        if not samples:
            return wrapper
        samples_by_key = {row["place"]: (row["texts"], row["pages"]) for row in samples}
        return to_json(
            map_slots(
                from_json(wrapper),
                lambda slot_key, slot: slot.informed(*samples_by_key[slot_key]),
            )
        )

    def update_wrappers(batch: pa.RecordBatch) -> dict:
        return {
            "wrapper": list(
                map(
                    apply_samples,
                    batch["wrapper"].to_pylist(),
                    batch["places"].to_pylist(),
                )
            )
        }

    slots = with_computed_columns(
        wrappers.filter("is_split"),
        extract_slots,
        _SLOTS,
        ["host", "cluster"],
        "wrapper",
    )
    slots = save(slots.select("host", "cluster", inline("slots")))
    merged_samples = slots.withColumn("salt", col("cluster") % _SALTS)
    agg_exprs = [
        sort_array(flatten(collect_list(name))).alias(name)
        for name in ("texts", "pages")
    ]
    # Two copies of a text are enough to show that it repeats.
    capped_texts = F.filter(
        "texts", lambda text, index: ~text.eqNullSafe(get("texts", index - 2))
    )
    truncated_samples = {
        "texts": F.slice(capped_texts, 1, 2 * MAX_SAMPLED_TEXTS),
        "pages": F.slice(array_distinct("pages"), 1, MAX_SAMPLED_PAGES),
    }
    for keys in ("host", "place", "salt"), ("host", "place"):
        merged_samples = (
            merged_samples.groupBy(*keys).agg(*agg_exprs).withColumns(truncated_samples)
        )
    cluster_samples = slots.select("host", "cluster", "place").join(
        save(merged_samples), ["host", "place"]
    )
    cluster_samples = cluster_samples.groupBy("host", "cluster").agg(
        collect_list(struct("place", "texts", "pages")).alias("places")
    )
    passthrough_cols = wrappers.drop("wrapper").columns
    return with_computed_columns(
        wrappers.join(cluster_samples, ["host", "cluster"], "left"),
        update_wrappers,
        "wrapper string",
        passthrough_cols,
        "wrapper",
    )


def _iter_content_slots(
    pattern: Pattern, parent_tag: str = "", in_article: bool = False
) -> Iterator[Slot]:
    """Yield the current page's slots, excluding boilerplate, static text and link lists."""
    if slot := pattern.slot:
        is_fixed = slot.is_fixed and not (in_article and parent_tag == "h1")
        is_menu = (
            parent_tag not in _PROSE_TAGS
            and slot.link_chars > _MAX_LINK_SHARE * slot.chars
        )
        if slot.blocks and not is_fixed and not is_menu:
            yield slot
    else:
        tag = pattern.tag
        for child in pattern.children:
            yield from _iter_content_slots(child, tag, in_article or tag == "article")


def _iter_slots_in_tags(pattern: Pattern, tags: Collection[str]) -> Iterator[Slot]:
    """Yield the current page's slots whose direct parent has one of the given tags."""
    for child in pattern.children:
        if not child.slot:
            yield from _iter_slots_in_tags(child, tags)
        elif child.slot.blocks and pattern.tag in tags:
            yield child.slot


def _has_headline(pattern: Pattern) -> bool:
    return any(slot.is_varied for slot in _iter_slots_in_tags(pattern, ["h1"]))


def _parts(pattern: Pattern) -> Iterator[Pattern]:
    for child in pattern.children:
        if child.label == GROUP:
            yield from (part._replace(is_repeated=True) for part in _parts(child))
        else:
            yield child


def _has_article_markup(pattern: Pattern) -> bool:
    """Return whether the subtree has an element labelled ``article`` or ``main`` outside boilerplate."""
    has_article_label = not {"article", "main"}.isdisjoint(pattern.label.split("."))
    return not pattern.is_furniture and (
        has_article_label or any(map(_has_article_markup, pattern.children))
    )


def _find_article(pattern: Pattern) -> Pattern:
    """Find the article subtree by descending into the dominant prose container, without losing the headline."""
    while pattern.tag != "article":
        scored_parts = [
            (sum(slot.chars for slot in _iter_content_slots(part)), part)
            for part in _parts(pattern)
        ]
        total_chars = sum(chars for chars, _ in scored_parts)
        if any(chars and part.tag == "h1" for chars, part in scored_parts):
            break
        candidates = [
            (_has_article_markup(part), chars, part)
            for chars, part in scored_parts
            if part.tag in CONTAINER_TAGS
            and not (part.is_repeated and part.tag != "article")
        ]
        candidates = [
            candidate
            for candidate in candidates
            if candidate[1]
            > total_chars * (_MARKED_SHARE if candidate[0] else _UNMARKED_SHARE)
        ]
        if not candidates:
            break
        best_part = max(candidates, key=lambda candidate: candidate[:2])[2]
        if (
            pattern.tag != "page"
            and _has_headline(pattern)
            and not _has_headline(best_part)
        ):
            break
        pattern = best_part
    return pattern
