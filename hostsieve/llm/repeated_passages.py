"""Substring deduplication by collinear chaining: find passages that repeat an earlier document, exactly or with edits.

1. Use every k-mer of a document as a seed, and join each shared seed to its first occurrence, in the document
   with the smallest id. This yields one hit per occurrence, however many documents share a passage.
2. Chain a document's matches against each source with gap costs, using a Fenwick tree.
3. Fetch the source words around each chain, however short, and align them, unless bounds show that no
   passage can result (`screening`).
4. Align matches not yet covered by a passage against other documents containing their seeds (`other_holders`).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostsieve.llm.chaining import FLANK, Match, align_chain, collinear_chains
from hostsieve.llm.documents import WORD_PATTERN, deduplicate_by_id, with_ids
from hostsieve.llm.other_holders import find_additional_passages
from hostsieve.llm.screening import PairMatches, AlignmentFilter
from hostsieve.llm.seeds import (
    CODE_DTYPE,
    Seeding,
    group_by_source,
    match_first_occurrences,
    concat_codes,
    encode_words,
)
from hostsieve.llm.shuffle_files import checkpoint_and_free
from hostsieve.llm.words import (
    RaggedArray,
    arrow_schema,
    to_record_batch,
    counts_to_bounds,
    map_texts,
)

_CHAINS_SCHEMA = "doc_id long, source_doc_id long, offset int, source_offset int, source_words int, codes binary, chain array<int>"
_PASSAGES_SCHEMA = "doc_id long, source_doc_id long, start long, end long, source_start long, source_end long, edits long"


def find_repeated_passages(docs: DataFrame, config: Seeding = Seeding()) -> DataFrame:
    """Return one row per passage of `doc_id` that also occurs in `source_doc_id`, a document with a smaller id.

    `start`, `end`, `source_start` and `source_end` are zero-based word offsets with exclusive ends. `edits` is the
    number of words inserted, deleted or substituted. Words are compared verbatim and whitespace is ignored.

    Every run of `config.min_words` words that also occurs in a document with a smaller id is covered by a
    passage. Passages may overlap but are never nested. Short or empty documents, and those that only repeat
    themselves, produce no rows. See `hostsieve.llm` for how other edge cases are handled.
    """
    texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), "text")
    matches = checkpoint_and_free(match_first_occurrences(texts, config))
    matched_ids = matches.select(
        F.explode(F.array("doc_id", "source_doc_id")).alias("doc_id")
    ).distinct()
    codes = checkpoint_and_free(
        map_texts(
            with_ids(texts, matched_ids), _encode_texts, "doc_id long, codes binary"
        )
    )

    match_list = F.collect_list(
        F.struct("source_doc_id", "source_start", "length", "start")
    ).alias("matches")
    matches_by_doc = (
        matches.filter("doc_id != source_doc_id").groupBy("doc_id").agg(match_list)
    )
    chains = _build_chains(codes.join(matches_by_doc, "doc_id"), config)
    sources = codes.select(
        F.col("doc_id").alias("source_doc_id"), F.col("codes").alias("source_codes")
    )
    first_byte = F.col("source_offset") * CODE_DTYPE.itemsize + 1
    num_bytes = F.col("source_words") * CODE_DTYPE.itemsize
    source_excerpt = F.substr("source_codes", first_byte, num_bytes)
    excerpts = chains.join(sources, "source_doc_id").withColumn(
        "source_codes", source_excerpt
    )

    passages = checkpoint_and_free(
        _drop_nested_passages(_align_excerpts(excerpts, config))
    )
    return _drop_nested_passages(
        passages.union(find_additional_passages(matches, codes, passages, config))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the words flagged by `find_repeated_passages`, and their trailing whitespace, from each document.

    Texts without passages, including null texts, are unchanged. A fully duplicated text becomes empty.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    rows = (
        deduplicate_by_id(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans, "doc_id", "left")
    )
    text = F.col("row.text")
    whitespace = r"[\x20\x09-\x0D]*"
    remaining_words = F.filter(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN + whitespace), 0),
        lambda _, index: ~F.exists(
            "spans", lambda span: (span.start <= index) & (index < span.end)
        ),
    )
    remaining_text = F.concat(
        F.regexp_extract(text, rf"\A{whitespace}", 0), F.concat_ws("", remaining_words)
    )
    cleaned_text = F.when(F.col("spans").isNull(), text).otherwise(remaining_text)
    return rows.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are fully contained in another passage of the same document."""
    sort_cols = (
        "start",
        F.desc("end"),
        "edits",
        "source_doc_id",
        "source_start",
        "source_end",
    )
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_end = F.zeroifnull(F.max("end").over(preceding_window))
    return (
        passages.withColumn("reached", max_preceding_end)
        .filter("end > reached")
        .drop("reached")
    )


def _encode_texts(rows: pa.RecordBatch) -> dict:
    return {
        "doc_id": rows["doc_id"],
        "codes": [codes.tobytes() for codes in encode_words(rows["text"])],
    }


def _matches_to_arrays(matches: pa.Array) -> Iterator[np.ndarray]:
    """Convert each list of matches to an array with one row per field."""
    fields = np.column_stack(
        [field.to_numpy() for field in matches.flatten().flatten()]
    )
    return (
        doc_matches.T
        for doc_matches in RaggedArray(
            fields, counts_to_bounds(matches.value_lengths().to_numpy())
        )
    )


def _build_chains(candidates: DataFrame, config: Seeding) -> DataFrame:
    """Return one row per chain: the document excerpt, the source range to fetch, and the matches relative to both."""
    schema = arrow_schema(_CHAINS_SCHEMA)

    def chain_document(
        doc_id: int, encoded_text: pa.BinaryScalar, matches: np.ndarray
    ) -> Iterator[tuple]:
        codes = np.frombuffer(encoded_text.as_buffer(), CODE_DTYPE)
        for source_id, source_matches in group_by_source(matches):
            for chain in collinear_chains(source_matches):
                first, last = chain[0], chain[-1]
                offset = max(first.start - FLANK, 0)
                source_offset = max(first.source_start - FLANK, 0)
                source_words = last.source_end + FLANK - source_offset
                excerpt = codes[offset : last.end + FLANK].tobytes()
                relative_matches = (
                    (np.array(chain) - (offset, source_offset, 0))
                    .astype(np.int32)
                    .ravel()
                )
                yield doc_id, source_id, offset, source_offset, source_words, excerpt, relative_matches

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            documents = zip(
                rows["doc_id"].to_pylist(),
                rows["codes"],
                _matches_to_arrays(rows["matches"]),
            )
            yield to_record_batch(
                [
                    chain
                    for document in documents
                    for chain in chain_document(*document)
                ],
                schema,
            )

    return candidates.mapInArrow(chain_batches, _CHAINS_SCHEMA)


def _align_excerpts(excerpts: DataFrame, config: Seeding) -> DataFrame:
    schema = arrow_schema(_PASSAGES_SCHEMA)

    def align_row(row: dict) -> Iterator[tuple]:
        words, source = (
            np.frombuffer(row[name], CODE_DTYPE).tolist()
            for name in ("codes", "source_codes")
        )
        chain = [
            Match(*row["chain"][i : i + 3]) for i in range(0, len(row["chain"]), 3)
        ]
        for alignment in align_chain(words, source, chain):
            if alignment.end - alignment.start >= config.min_words:
                doc_span = (
                    row["offset"] + alignment.start,
                    row["offset"] + alignment.end,
                )
                source_span = (
                    row["source_offset"] + alignment.source_start,
                    row["source_offset"] + alignment.source_end,
                )
                yield row["doc_id"], row[
                    "source_doc_id"
                ], *doc_span, *source_span, alignment.edits

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            candidates = rows.filter(_prefilter_chains(rows, config)).to_pylist()
            yield to_record_batch(
                [passage for row in candidates for passage in align_row(row)], schema
            )

    return excerpts.mapInArrow(align_batches, _PASSAGES_SCHEMA)


def _prefilter_chains(chains: pa.RecordBatch, config: Seeding) -> np.ndarray:
    excerpts = concat_codes(
        chains["codes"].to_pylist() + chains["source_codes"].to_pylist()
    )
    rows = np.arange(len(chains)).repeat(
        chains["chain"].value_lengths().to_numpy() // 3
    )
    matches = PairMatches(
        rows,
        rows,
        rows + len(chains),
        *chains["chain"].flatten().to_numpy().reshape(-1, 3).T,
    )
    return AlignmentFilter(excerpts, config.min_words).passes(matches, len(chains))
