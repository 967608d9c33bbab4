"""PII sanitisation based on information-theoretic disclosure risk (Sanchez and Batet, 2016).

Masking an address is not enough if a nearby surname identifies the same person. The protected entities are the
identifiers found in the corpus. An entity e has information content IC(e) = -log p(e), of which a term t discloses
PMI(e; t) = log p(e, t) / (p(e) p(t)). All probabilities are estimated from document frequencies over the whole corpus.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcellar.llm.batches import CHUNK_BYTES, Columns, annotate, map_texts
from starcellar.llm.documents import (
    DOCUMENT_KEY,
    columns_except,
    key_columns,
    text_or_empty,
)
from starcellar.llm.spans import (
    LABELLED_SPANS_TYPE,
    Pattern,
    Span,
    find_spans,
    build_mask_edits,
    replace_ranges,
)
from starcellar.llm.storage import CheckpointManager
from starcellar.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    Words,
    distinct_pairs,
    encode,
    split_words,
)
from starcellar.operators.joins import skew_join
from starcellar.sources.scratch import checkpoint

REMOVED = "[REMOVED]"

_DisclosurePredicate = Callable[[str], Column]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match[0])
    luhn_digits = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return len(digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_PATTERNS = (
    Pattern(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        leading_run="[A-Za-z0-9._%+-]",
    ),
    Pattern("ip", r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, leading_run="[0-9]"),
    Pattern("card", r"[0-9](?:[ -]?[0-9]){12,}", _is_card_number),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match[0])) <= 15,
    ),
)


def sanitise(
    docs: DataFrame,
    protected: Sequence[Pattern] = PII_PATTERNS,
    broader: Mapping[str, str] | None = None,
    max_disclosure: float = 0.9,
    min_documents: int = 1,
) -> DataFrame:
    """Add each text's ``identifiers``, the terms ``revealing`` them, and a ``sanitised_text`` with both redacted.

    A term reveals an entity if they co-occur anywhere in a text and the term discloses more than the fraction
    ``max_disclosure`` of the entity's information content. In those texts, every occurrence of the term is
    ``generalised`` to its entry in the small taxonomy ``broader``, falling back to its first two characters. If the
    generalisation still reveals the entity, the term is ``removed``. Identifiers are always masked.

    Frequencies can't distinguish a surname that occurs once from any other word that does, so both are redacted. To
    keep both, raise ``min_documents``, the minimum number of texts in which a term and an entity must co-occur.

    Texts without identifiers, including null and empty ones, are counted but are never modified or shuffled.
    Duplicate rows are counted separately and get identical results. Ids may be null.
    """
    annotated = annotate(
        docs,
        partial(_find_identifiers, protected=protected),
        f"identifiers {LABELLED_SPANS_TYPE}",
    )
    pii_docs = checkpoint(annotated.filter(F.size("identifiers") > 0))
    texts = pii_docs.select(
        *key_columns(), text_or_empty().alias("text"), "identifiers"
    )
    exceeds_threshold = partial(
        _exceeds_disclosure_threshold, docs.count(), max_disclosure
    )
    with CheckpointManager() as checkpoints:
        term_counts = checkpoints.table(_term_counts(docs, broader))
        mentions = checkpoints.table(_count_entity_mentions(texts, checkpoints))
        candidates = checkpoints.table(
            _find_candidate_terms(
                texts, mentions, term_counts, broader, exceeds_threshold
            )
        )
        disclosing_pairs = checkpoints.table(
            _find_disclosing_pairs(
                candidates, term_counts, exceeds_threshold, min_documents
            )
        )
        edits = checkpoint(_build_term_replacements(candidates, disclosing_pairs))

    schema = f"revealing {LABELLED_SPANS_TYPE}, sanitised_text string"
    clean_docs = annotated.filter(F.size("identifiers") == 0).select(
        *columns_except(annotated, ["revealing", "sanitised_text"]),
        F.array().cast(LABELLED_SPANS_TYPE).alias("revealing"),
        F.col("text").alias("sanitised_text"),
    )
    return clean_docs.union(
        annotate(pii_docs, partial(_sanitise_texts, protected=protected), schema, edits)
    )


def _find_identifiers(texts: pa.Array, protected: Sequence[Pattern]) -> Columns:
    return {"identifiers": find_spans(texts, protected)}


def _exceeds_disclosure_threshold(
    documents: int, max_disclosure: float, together: str
) -> Column:
    """Return whether a term exceeds the threshold. ``together`` names the term-entity co-occurrence count column."""
    information_content = F.log2(documents / F.col("with_entity"))
    return (
        information_content + F.log2(F.col(together) / F.col("with_term"))
        > max_disclosure * information_content
    )


def _term_counts(docs: DataFrame, broader: Mapping[str, str] | None) -> DataFrame:
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_texts(
        texts,
        partial(_count_terms, broader=broader),
        "term string, found bigint",
        4 * CHUNK_BYTES,
    )
    return partial_counts.groupBy("term").agg(F.sum("found").alias("with_term"))


def _count_entity_mentions(
    texts: DataFrame, checkpoints: CheckpointManager
) -> DataFrame:
    """Return one row per document and entity, with its ``copies`` and the entity's document frequency, ``with_entity``.

    Entities that occur only in the same single text have identical co-occurrence counts with every term. They are
    merged under one key to avoid a cross product, such as every address with every surname in a contact directory.
    """
    raw_mentions = map_texts(
        texts, _extract_mentions, "doc_id bigint, digest bigint, entity string"
    )
    mentions = checkpoints.table(
        raw_mentions.groupBy(*DOCUMENT_KEY, "entity").agg(F.count("*").alias("copies"))
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        (F.min("digest") == F.max("digest")).alias("in_one_text"),
    )
    entity_key = (
        F.when(F.col("in_one_text"), F.col("digest").cast("string"))
        .otherwise(F.col("entity"))
        .alias("entity")
    )
    return (
        skew_join(mentions, entities, ["entity"], "inner")
        .select(*DOCUMENT_KEY, entity_key, "copies", "with_entity")
        .distinct()
    )


def _find_candidate_terms(
    texts: DataFrame,
    mentions: DataFrame,
    term_counts: DataFrame,
    broader: Mapping[str, str] | None,
    exceeds_threshold: _DisclosurePredicate,
) -> DataFrame:
    """Join each mention to the ``terms`` in its text that are rare enough to reveal one of the text's entities.

    A term is pruned only if it would stay under the threshold even if it occurred in every document containing the
    text's most frequent entity. That bound also holds for rarer entities, and for the term's generalisation, which is
    at least as frequent as the term.
    """
    max_entity_counts = mentions.groupBy(*DOCUMENT_KEY).agg(
        F.max("with_entity").alias("with_entity")
    )
    doc_terms = map_texts(
        skew_join(texts.drop("identifiers"), max_entity_counts, DOCUMENT_KEY, "inner"),
        partial(_distinct_terms, broader=broader),
        "doc_id bigint, digest bigint, with_entity bigint, term string, general string",
    )
    rare_terms = skew_join(doc_terms, term_counts, ["term"], "inner").filter(
        exceeds_threshold("with_entity")
    )
    terms_by_doc = rare_terms.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("term", "general")).alias("terms")
    )
    return skew_join(mentions, terms_by_doc, DOCUMENT_KEY, "inner")


def _find_disclosing_pairs(
    candidates: DataFrame,
    term_counts: DataFrame,
    exceeds_threshold: _DisclosurePredicate,
    min_documents: int,
) -> DataFrame:
    """Return the (entity, term) pairs over the threshold. Generalisations are counted and tested as separate terms."""
    pairs = (
        candidates.withColumn(
            "term", F.explode(F.array_union("terms.term", "terms.general"))
        )
        .groupBy("entity", "with_entity", "term")
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= min_documents)
    )
    return (
        skew_join(pairs, term_counts, ["term"], "inner")
        .filter(exceeds_threshold("together"))
        .select("entity", "term")
    )


def _build_term_replacements(
    candidates: DataFrame, disclosing_pairs: DataFrame
) -> DataFrame:
    """Map each document's revealing terms to their generalisations, or ``REMOVED`` if those also reveal an entity."""
    doc_terms = candidates.select(*DOCUMENT_KEY, "entity", F.inline("terms"))
    unsafe_generalisations = disclosing_pairs.select(
        "entity", F.col("term").alias("general"), F.lit(True).alias("too_narrow")
    )
    flagged_terms = skew_join(
        skew_join(doc_terms, disclosing_pairs, ["entity", "term"], "left_semi"),
        unsafe_generalisations,
        ["entity", "general"],
    )
    terms = flagged_terms.groupBy(*DOCUMENT_KEY, "term", "general").agg(
        (F.count("too_narrow") == 0).alias("safe")
    )
    edit = F.struct(
        "term",
        F.when(F.col("safe"), F.col("general")).otherwise(REMOVED).alias("replacement"),
    )
    return terms.groupBy(*DOCUMENT_KEY).agg(F.collect_list(edit).alias("edits"))


def _split_terms(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _overlapping_word_indices(
    starts: np.ndarray, ends: np.ndarray, span: Span
) -> range:
    """Return the indices of the words that overlap a span."""
    return range(
        np.searchsorted(ends, span.start, "right"), np.searchsorted(starts, span.end)
    )


def _generalise(terms: pa.Array, broader: Mapping[str, str] | None) -> pa.Array:
    """Return each term's generalisation, wrapped in brackets so it can't collide with a real term."""
    terms = terms.cast(pa.string())
    generalisations = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, 2), "*", ""
    )
    if broader:
        taxonomy_indices = pc.index_in(terms, pc.ascii_lower(pa.array(list(broader))))
        generalisations = pc.coalesce(
            pa.array(list(broader.values())).take(taxonomy_indices), generalisations
        )
    return pc.binary_join_element_wise("[", generalisations, "]", "")


def _count_terms(batch: pa.RecordBatch, broader: Mapping[str, str] | None) -> Columns:
    """Compute the document frequency of each term and each generalisation within a batch."""
    words = _split_terms(batch["text"])
    codes, terms = encode(words.strings())
    generalisation_codes, generalisations = encode(_generalise(terms, broader))
    row_indices, codes = distinct_pairs(words.owners(), codes)
    _, generalisation_codes = distinct_pairs(row_indices, generalisation_codes[codes])
    return {
        "term": pa.concat_arrays([terms.cast(pa.string()), generalisations]),
        "found": np.concatenate(
            [np.bincount(codes), np.bincount(generalisation_codes)]
        ),
    }


def _distinct_terms(
    batch: pa.RecordBatch, broader: Mapping[str, str] | None
) -> Columns:
    """Return one row per text and distinct term. As in ``_count_terms``, words inside identifiers are included."""
    words = _split_terms(batch["text"])
    codes, terms = encode(words.strings())
    row_indices, codes = distinct_pairs(words.owners(), codes)
    passthrough_columns = {
        name: batch[name].take(row_indices) for name in [*DOCUMENT_KEY, "with_entity"]
    }
    return {
        **passthrough_columns,
        "term": terms.cast(pa.string()).take(codes),
        "general": _generalise(terms, broader).take(codes),
    }


def _extract_mentions(batch: pa.RecordBatch) -> Columns:
    """Return one row per text and distinct entity."""
    row_indices, entities = [], []
    for row_index, (text, spans) in enumerate(
        zip(batch["text"].to_pylist(), batch["identifiers"].to_pylist(), strict=True)
    ):
        for entity in {
            _normalise_entity(span["kind"], text[span["start"] : span["end"]])
            for span in spans
        }:
            row_indices.append(row_index)
            entities.append(entity)
    keys = {
        name: batch[name].take(np.array(row_indices, np.int64)) for name in DOCUMENT_KEY
    }
    return {**keys, "entity": entities}


def _normalise_entity(kind: str, value: str) -> str:
    """Return a canonical key for an identifier, so that formatting variants map to the same entity."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def _sanitise_texts(
    texts: pa.Array, findings: pa.Array, protected: Sequence[Pattern]
) -> Columns:
    revealing, sanitised = [], []
    for text, spans, finding in zip(
        texts.to_pylist(),
        find_spans(texts, protected),
        findings.to_pylist(),
        strict=True,
    ):
        term_edits = (
            list(_find_term_occurrences(text, finding["edits"], spans))
            if finding
            else []
        )
        revealing.append(
            [
                ("removed" if replacement == REMOVED else "generalised", start, end)
                for start, end, replacement in term_edits
            ]
        )
        sanitised.append(replace_ranges(text, build_mask_edits(spans) + term_edits))
    return {"revealing": revealing, "sanitised_text": sanitised}


def _find_term_occurrences(
    text: str, edits: list[dict], identifiers: list[Span]
) -> Iterator[tuple[int, int, str]]:
    """Yield (start, end, replacement) for each occurrence of a term in ``edits`` outside the identifier spans."""
    words = _split_terms(pa.array([text]))
    starts, ends = words.characters(0)
    edit_indices = (
        pc.index_in(words.strings(), pa.array([edit["term"] for edit in edits]))
        .fill_null(-1)
        .to_numpy()
    )
    masked_indices = {
        index
        for span in identifiers
        for index in _overlapping_word_indices(starts, ends, span)
    }
    for index in np.flatnonzero(edit_indices >= 0).tolist():
        if index not in masked_indices:
            yield int(starts[index]), int(ends[index]), edits[edit_indices[index]][
                "replacement"
            ]
