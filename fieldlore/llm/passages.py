"""Find and remove long passages that are exact or near duplicates of text in an earlier document.

1. Join every seed to its first occurrence in the corpus. This yields one anchor per occurrence
   rather than per pair, however many documents share a passage. ``echoes`` marks repeated seeds.
2. Chain each document's anchors by source, unless the surrounding words rule out a passage.
3. Fetch the few *pages* (fixed-size blocks) of source words around each chain, and extend the
   alignment until the score drops. If it runs past those pages, fetch the whole source.
4. Match the remaining windows against each other exactly. This catches passages with no anchor into
   their true source, because all their seeds first occurred in shorter fragments elsewhere.
5. Chain and align the repeated regions that are still uncovered against each other.

Every 50-word passage with an identity of 0.8 shares at least seven seeds with its source. It is
aligned if one of them first occurs in the source, or if half of some 50-word window is repeated in
both documents. A passage ends where its alignment score peaks, and must meet the minimum length at
that point.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from fieldlore.llm import chaining
from fieldlore.llm.chaining import (
    SEED_WORDS,
    Anchor,
    window_hashes,
    window_sums,
    hash_words,
)
from fieldlore.llm.columns import let
from fieldlore.llm.corpus import KEY, with_document_key, text_or_empty
from fieldlore.llm.echo_regions import (
    REGIONS_SCHEMA,
    core_windows,
    find_regions,
    with_region_passages,
)
from fieldlore.llm.passage_bounds import make_chain_filter
from fieldlore.llm.seed_join import map_anchors
from fieldlore.llm.workers import slice_by_bytes
from fieldlore.operators.frames import union_all
from fieldlore.operators.joins import lookup_join, split_by_keys
from fieldlore.scratch import (
    materialize,
    materialize_with_cleanup,
    releasing_shuffles,
    write_snapshot,
)
from fieldlore.sources.tasks import (
    Record,
    map_records,
    pickle_module_by_value,
    small_batches,
)

MIN_WORDS = 50
MIN_IDENTITY = 0.8
PAGE_WORDS = 32

# Sentinel page number that requests the entire source document.
_WHOLE_DOCUMENT = -1
_NO_PAGES = range(0)
_ALL_PAGES = range(_WHOLE_DOCUMENT, _WHOLE_DOCUMENT + 1)
# Sources with at least this many chains are fetched in full, so one check can prune all the chains.
_MANY_CHAINS = 16
_SOURCE_KEY = ("source_id", "source_version")
_KEY_FIELDS = "doc_id long, version int"
_SOURCE_FIELDS = "source_id: long, source_version: int"
_CHAINED_SCHEMA = f"""{_KEY_FIELDS}, echoes binary, chains array<struct<
    {_SOURCE_FIELDS}, numbers: array<int>, packed: binary>>"""
_PASSAGES_SCHEMA = (
    "array<struct<first_word: int, end_word: int, source_id: long, identity: double>>"
)
_ALIGNED_SCHEMA = f"""{_CHAINED_SCHEMA}, passages {_PASSAGES_SCHEMA}, regions {REGIONS_SCHEMA},
    leftovers array<struct<seed: long, starts: array<int>>>"""
_KEPT_RANGES_SCHEMA = "struct<gaps: array<struct<first: int, size: int>>, rest: int>"

# (source key, page numbers to fetch, anchors in ascending order)
_Chain = tuple[tuple, range, list[Anchor]]


def _hash_document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each document's ``text`` with its word hashes, in a ``codes`` column."""
    for chunk in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    ):
        codes = pa.array(
            [codes.tobytes() for codes in hash_words(chunk["text"])], pa.binary()
        )
        yield chunk.select(KEY).append_column("codes", codes)


def _with_first_occurrence(seeds: DataFrame) -> DataFrame:
    """Keep rows with a duplicated ``seed``, adding the key of its first occurrence as ``first``."""
    first_seen_df = seeds.groupBy("seed").agg(
        F.min(struct(*KEY)).alias("first"), count("*").alias("n")
    )
    return lookup_join(seeds, first_seen_df.where("n > 1").drop("n"), "seed", "inner")


def _pack_chains(chains: Iterable[_Chain]) -> list[tuple]:
    """Serialise chains into one entry per source: its key, page numbers and chains as bytes."""
    by_source = defaultdict(lambda: (set(), []))
    for rank, (source, page_numbers, anchors) in enumerate(chains):
        requested_pages, values = by_source[source]
        requested_pages.update(page_numbers)
        values += rank, page_numbers.start, page_numbers.stop, len(anchors)
        for anchor in anchors:
            values += anchor
    return [
        (*source, sorted(requested_pages), np.array(values, "<i4").tobytes())
        for source, (requested_pages, values) in by_source.items()
    ]


def _unpack_chains(by_source: dict[tuple, bytes]) -> list[_Chain]:
    """Deserialise the chains of the given sources, restoring their original order."""
    by_rank = {}
    for source, packed in by_source.items():
        values = np.frombuffer(packed, "<i4").tolist()
        cursor = 0
        pairs = list(zip(values[::2], values[1::2]))
        while cursor < len(pairs):
            (rank, start), (stop, size) = pairs[cursor : cursor + 2]
            cursor += 2 + size
            by_rank[rank] = source, range(start, stop), pairs[cursor - size : cursor]
    return [by_rank[rank] for rank in sorted(by_rank)]


def _chain_anchors(
    key: tuple, echoes: np.ndarray, by_source: dict[tuple, list[Anchor]], min_words: int
) -> Record | None:
    """Chain a document's anchors, or return None if it has no anchors and no repeated region.

    Chains are sorted longest first. Page fetches are deferred for a chain well inside another.
    """
    is_repeated = np.zeros(echoes[-1] + min_words, bool)
    chains = []
    planned_chains = []
    is_repeated[echoes] = True
    if not (by_source or core_windows(is_repeated, min_words).any()):
        return None
    for source, anchors in by_source.items():
        source_chains = list(chaining.chains(anchors))
        chains += [
            (chain, source, len(source_chains) >= _MANY_CHAINS)
            for chain in source_chains
        ]
    chains.sort(key=lambda chain: chain[0][0][0] - chain[0][-1][0])
    is_open = bytearray(is_repeated)
    for anchors, source, has_many_chains in chains:
        (first, source_first), (last, source_last) = anchors[0], anchors[-1]
        if not _has_open_seed_nearby(is_open, anchors, min_words):
            page_numbers = _NO_PAGES
        elif has_many_chains:
            page_numbers = _ALL_PAGES
        else:
            low = max(source_first - PAGE_WORDS // 2, 0)
            high = source_last + PAGE_WORDS * 3 // 4
            page_numbers = range(low // PAGE_WORDS, high // PAGE_WORDS + 1)
        planned_chains.append((source, page_numbers, anchors))
        if last - first >= min_words:
            np.frombuffer(is_open, bool)[first : last + 1] = False
    return dict(
        zip(KEY, key),
        echoes=np.packbits(is_repeated).tobytes(),
        chains=_pack_chains(planned_chains),
    )


def _has_open_seed_nearby(
    is_open: bytearray, anchors: list[Anchor], width: int
) -> bool:
    """Return whether an open (repeated but uncovered) seed could share a window with the chain."""
    return is_open.find(1, max(anchors[0][0] - width, 0), anchors[-1][0] + width) >= 0


def _source_pages(chained: DataFrame, coded: DataFrame) -> DataFrame:
    """Fetch the ``pages`` of word hashes for each document's chains, reading each source once."""
    references_df = chained.select(*KEY, inline("chains")).drop("packed").distinct()
    requests_df = references_df.select(
        *KEY, *_SOURCE_KEY, explode("numbers").alias("page")
    )
    sources_df = (
        requests_df.groupBy(*_SOURCE_KEY).agg(collect_set("page")).toDF(*KEY, "numbers")
    )

    def extract_pages(rows: Iterator[Record]) -> Iterator[Record]:
        for row in rows:
            codes = np.frombuffer(row["codes"], "<u4")
            pages = {n: codes[n * PAGE_WORDS :][:PAGE_WORDS] for n in row["numbers"]}
            pages[_WHOLE_DOCUMENT] = codes
            yield row | {"pages": [(n, pages[n].tobytes()) for n in row["numbers"]]}

    schema = f"{_KEY_FIELDS}, pages array<struct<page: int, codes: binary>>"
    pages_df = map_records(
        lookup_join(coded, sources_df, KEY, "inner"), extract_pages, schema, 256
    )
    pages_df = pages_df.select(*KEY, inline("pages")).toDF(
        *_SOURCE_KEY, "page", "codes"
    )
    fetched_df = lookup_join(requests_df, pages_df, [*_SOURCE_KEY, "page"], "inner")
    return fetched_df.groupBy(*KEY).agg(
        collect_list(struct(*pages_df.columns)).alias("pages")
    )


def _uncovered_windows(
    codes: np.ndarray, is_repeated: np.ndarray, covered: np.ndarray, width: int
) -> list:
    """Return ``(hash, starts)`` for windows with only repeated seeds that are not fully covered."""
    n_seeds = width - SEED_WORDS + 1
    if b"\1" * n_seeds not in is_repeated.tobytes():
        return []
    is_candidate = (window_sums(is_repeated, n_seeds) == n_seeds) & (
        window_sums(covered, width) < width
    )
    starts = np.flatnonzero(is_candidate)
    starts_by_hash = defaultdict(list)
    if len(starts):
        hashes = window_hashes(codes[starts[0] : starts[-1] + width], width)[
            starts - starts[0]
        ]
        for window_hash, start in zip(hashes.tolist(), starts.tolist()):
            starts_by_hash[window_hash].append(start)
    return list(starts_by_hash.items())


def _align_documents(
    documents: Iterator[Record], min_words: int, min_identity: float
) -> Iterator[Record]:
    """Align each document's chains, yielding its passages and uncovered windows and regions.

    If more source pages are needed, yield the document's ``chains`` for a retry instead. A chain
    that had all its pages and produced no passage is not retried.
    """
    for document in documents:
        codes, passages, incomplete_sources = (
            np.frombuffer(document["codes"], "<u4"),
            [],
            set(),
        )
        if len(codes) < min_words:
            continue
        repeat_bitmap = np.frombuffer(document["echoes"], np.uint8)
        covered = np.zeros(len(codes), bool)
        is_repeated = np.unpackbits(
            repeat_bitmap, count=len(codes) - SEED_WORDS + 1
        ).view(bool)
        pages = {
            tuple(key): page for *key, page in map(dict.values, document["pages"] or [])
        }
        full_sources = {
            key[:-1]: np.frombuffer(pages[key], "<u4")
            for key in pages
            if key[-1] == _WHOLE_DOCUMENT
        }
        filters = {
            key: make_chain_filter(codes, full_sources[key], min_words, min_identity)
            for key in full_sources
        }
        candidate_sources = {
            key: full_sources[key].tolist() for key in full_sources if filters[key]
        }
        packed = {
            tuple(key): chains
            for *key, _, chains in map(dict.values, document["chains"])
        }
        chains = _unpack_chains(
            {key: packed[key] for key in packed if filters.get(key, True)}
        )
        words, is_open, remaining_chains = (
            codes.tolist() if chains else [],
            bytearray(is_repeated),
            [],
        )
        for source, page_numbers, anchors in chains:
            if source in candidate_sources and not filters[source](anchors):
                continue
            remaining_chains.append((source, page_numbers, anchors))
            if source in incomplete_sources or not _has_open_seed_nearby(
                is_open, anchors, min_words
            ):
                continue
            if source in candidate_sources:
                page_numbers, source_words = _ALL_PAGES, candidate_sources[source]
            elif page_numbers:
                page_bytes = b"".join([pages[*source, n] for n in page_numbers])
                source_words = np.frombuffer(page_bytes, "<u4").tolist()
            else:
                incomplete_sources.add(source)
                continue
            if offset := max(page_numbers[0], 0) * PAGE_WORDS:
                anchors = [(pos, source_pos - offset) for pos, source_pos in anchors]
            matches, *hit_boundary = chaining.align_chain(
                words, source_words, anchors, min_words, min_identity
            )
            may_have_more = (
                page_numbers != _ALL_PAGES
                and len(source_words) == len(page_numbers) * PAGE_WORDS
            )
            if (hit_boundary[0] and offset) or (hit_boundary[1] and may_have_more):
                incomplete_sources.add(source)
            elif not matches:
                remaining_chains.pop()
            for span in chaining.mark_covered(covered, matches):
                passages.append((span.first, span.end, source[0], span.identity))
                np.frombuffer(is_open, bool)[
                    span.first : span.end - SEED_WORDS + 1
                ] = False
        if incomplete_sources:
            retries = [
                (key, _ALL_PAGES if key in incomplete_sources else requested, chain)
                for key, requested, chain in remaining_chains
            ]
            yield document | {
                "codes": None,
                "pages": None,
                "chains": _pack_chains(retries),
            }
            continue
        result = {"passages": passages, "leftovers": [], "regions": []}
        if not covered.all():
            result["leftovers"] = _uncovered_windows(
                codes, is_repeated, covered, min_words
            )
            result["regions"] = find_regions(codes, is_repeated, covered, min_words)
        if any(result.values()):
            yield {name: document[name] for name in KEY} | result


def _align_to_first_occurrences(texts: DataFrame, **thresholds: float) -> DataFrame:
    """Align every document with the first occurrences of its seeds."""
    build_chains = partial(_chain_anchors, min_words=thresholds["min_words"])
    completed_dfs = []
    hashed = texts.mapInArrow(_hash_document_words, f"{_KEY_FIELDS}, codes binary")
    hashed = write_snapshot(hashed, size=F.sum(octet_length("codes")))
    n_words = (hashed.metrics["size"] or 0) // 4
    join_seeds = partial(
        map_anchors,
        hashed.rows,
        n_words,
        build_chains,
        _CHAINED_SCHEMA,
        PAGE_WORDS,
        **thresholds,
    )
    chains_df = materialize_with_cleanup(texts.sparkSession, join_seeds)
    while True:
        n_pending = chains_df.count()
        source_keys_df = chains_df.select(inline("chains")).select(*_SOURCE_KEY)
        sources_df, _ = split_by_keys(hashed.rows, source_keys_df.toDF(*KEY), n_pending)
        pending_df, _ = split_by_keys(hashed.rows, chains_df.select(*KEY), n_pending)
        with_pages_df = materialize(
            lookup_join(chains_df, _source_pages(chains_df, sources_df), KEY)
        )
        input_df = lookup_join(pending_df, with_pages_df, KEY, "inner")
        aligned_df = map_records(
            input_df, partial(_align_documents, **thresholds), _ALIGNED_SCHEMA
        )
        snapshot = write_snapshot(aligned_df, unfinished=count("chains"))
        completed_dfs.append(snapshot.rows.where("chains IS NULL"))
        if not snapshot.metrics["unfinished"]:
            return union_all(completed_dfs)
        chains_df = snapshot.rows.where("chains IS NOT NULL").select(*chains_df.columns)


def _match_remaining_windows(aligned_df: DataFrame, width: int) -> DataFrame:
    """Match uncovered windows exactly against earlier documents' and merge them into passages."""
    window_spec = Window.partitionBy(*KEY, "source_id").orderBy("start")
    starts_passage = (
        col("start") > lag("start", 1, -width - 1).over(window_spec) + width
    )
    return (
        _with_first_occurrence(aligned_df.select(*KEY, inline("leftovers")))
        .where(struct(*KEY) > col("first"))
        .selectExpr(*KEY, "first.doc_id AS source_id", "explode(starts) AS start")
        .withColumn("passage", count_if(starts_passage).over(window_spec))
        .groupBy(*KEY, "source_id", "passage")
        .agg(
            F.min("start").alias("first_word"),
            (F.max("start") + width).alias("end_word"),
        )
        .selectExpr(*KEY, "first_word", "end_word", "source_id", "1D AS identity")
    )


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id.

    Each row has the ``KEY`` columns, the zero-based word range ``[first_word, end_word)``, the
    ``source_id`` and the alignment ``identity``. Passages may overlap. Words are split on ASCII
    whitespace.
    """
    if min_words < SEED_WORDS:
        raise ValueError("passages this short need not hold a seed")
    texts_df = with_document_key(docs).select(*KEY, col("text").cast("binary"))
    with releasing_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        aligned_df = _align_to_first_occurrences(
            texts_df, min_words=min_words, min_identity=min_identity
        )
        exact_matches_df = materialize(_match_remaining_windows(aligned_df, min_words))
        regions_df = aligned_df.select(*KEY, inline("regions"))
        fallback_df = with_region_passages(
            exact_matches_df, regions_df, min_words, min_identity
        )
        return aligned_df.select(*KEY, inline("passages")).union(fallback_df)


def _kept_ranges(passages: Column) -> Column:
    """Return the word ``gaps`` before and between sorted passages, and the tail offset ``rest``."""
    initial = expr("struct(array(), 0)").cast(_KEPT_RANGES_SCHEMA)

    def add_gap(acc: Column, passage: Column) -> Column:
        size = greatest(passage.first_word - acc.rest, lit(0))
        gaps = array_append(
            acc.gaps, struct(acc.rest.alias("first"), size.alias("size"))
        )
        return struct(
            gaps.alias("gaps"), greatest(acc.rest, passage.end_word).alias("rest")
        )

    return aggregate(passages, initial, add_gap)


def _with_passages_removed(
    docs: DataFrame, min_words: int, min_identity: float
) -> DataFrame:
    """Add ``passages``, ``remainder`` and ``n_removed_words`` to the ``with_document_key`` rows.

    All three are null for documents with no repeated passage.
    """
    passages_df = find_repeated_passages(docs, min_words, min_identity)
    passages = sort_array(collect_list(struct(*passages_df.columns[len(KEY) :])))
    per_document_df = passages_df.groupBy(*KEY).agg(passages.alias("passages"))
    ranges_df = materialize(
        per_document_df.withColumn("kept", _kept_ranges(col("passages")))
    )
    gaps = col("kept.gaps")
    tail_start = col("kept.rest")

    def rebuild_text(words: Column) -> Column:
        gap_words = flatten(
            transform(gaps, lambda gap: F.slice(words, gap.first + 1, gap.size))
        )
        return array_join(
            concat(gap_words, F.slice(words, tail_start + 1, F.size(words))), ""
        )

    spaced_words = regexp_extract_all(
        text_or_empty("row.text"), lit(r"(?:^\s+)?\S+\s*"), 0
    )
    return lookup_join(
        with_document_key(docs).drop("text"), ranges_df, KEY
    ).withColumns(
        {
            "remainder": when(tail_start.isNotNull(), let(spaced_words, rebuild_text)),
            "n_removed_words": aggregate(
                gaps, tail_start, lambda acc, gap: acc - gap.size
            ),
        }
    )


def passage_report(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_words`` and the removed ``passages``.

    A passage is kept in the document with the smallest id. Null ids sort first, and ties are broken
    deterministically. Repeats within a document are kept. Duplicate rows count as one document and
    get the same result. Null, empty and short texts have no passages and are returned unchanged,
    and long texts are searched in full. Other columns are ignored, and empty input returns no rows.
    """
    return _with_passages_removed(docs, min_words, min_identity).select(
        "doc_id",
        coalesce("remainder", col("row.text").cast("string")).alias("text"),
        coalesce("n_removed_words", lit(0)).cast("long").alias("n_removed_words"),
        coalesce("passages", array()).alias("passages"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY
) -> DataFrame:
    """Deduplicate ``text`` as in ``passage_report``, dropping rows whose words are all removed.

    If present, ``n_chars`` is recomputed for modified texts. All other columns are unchanged.
    """
    updates = {"text": col("remainder"), "n_chars": length("remainder")}
    columns = []
    for name, dtype in docs.dtypes:
        original = col("row").getField(name)
        updated = (
            coalesce(updates[name].cast(dtype), original)
            if name in updates
            else original
        )
        columns.append(updated.alias(name))
    return (
        _with_passages_removed(docs, min_words, min_identity)
        .where("NOT remainder <=> ''")
        .select(*columns)
    )


pickle_module_by_value(__name__)
