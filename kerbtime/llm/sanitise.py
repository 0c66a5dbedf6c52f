"""Information-theoretic PII sanitisation using only built-in Spark functions.

Masking an address is not enough if the surrounding words still identify its owner. Each distinct
address or number `c` is a protected entity with information content IC(c) = -log p(c). A term `t`
reveals PMI(c; t) = log p(c | t) / p(c) of that information. The ratio PMI / IC is the term's
*disclosure* score: 0 if the term is independent of the entity, 1 if it never occurs without it. All
probabilities are relative document frequencies over the whole corpus.

Every entity is scored, however rare. A single co-occurrence may be due to chance, so its p(c | t)
is smoothed by giving the term one pseudo-document that contains the entity with probability p(c).
A word that appears only in an entity's single document then scores about 1 - log 2 / IC(c).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from kerbtime.llm import personal_spans as spans
from kerbtime.llm.expressions import let
from kerbtime.llm.texts import clean_text
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize, materialize_with_metric

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Maximum number of revealing terms to broadcast. Above this, a shuffle join gives the same result.
BROADCAST_TERMS = 500_000


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds for generalising and removing terms.

    A term co-occurs with an entity if both appear in the same document. Terms scoring at least
    `generalise_at` are replaced by their class, and those scoring at least `remove_at` are removed.
    This applies to every document, including those that contain no entity.
    """

    generalise_at: float = 0.9
    remove_at: float = 1.0


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _explode_entities(pii_docs: DataFrame) -> DataFrame:
    """Return one (`row`, `entity`) record for each distinct entity in each document."""

    def build_entity_key(code_points: Column, span: Column) -> Column:
        value = spans.slice_code_points(code_points, span.start, span.end)
        normalised = when(
            span.kind.isin("card", "phone"), spans.extract_digits(value)
        ).otherwise(value)
        return concat_ws(":", span.kind, lower(normalised))

    entities = let(
        spans.to_code_points(clean_text("doc.text")),
        lambda code_points: transform(
            "entities", lambda span: build_entity_key(code_points, span)
        ),
    )
    return pii_docs.select("row", explode(array_distinct(entities)).alias("entity"))


def _compute_disclosure_scores(docs: DataFrame, pii_docs: DataFrame) -> DataFrame:
    """Compute the maximum `disclosure` of each `term` that co-occurs with an entity."""
    mentions = materialize(_explode_entities(pii_docs), "mentions")
    entity_stats = mentions.groupBy("entity").agg(
        count("*").alias("with_entity"), bit_xor(xxhash64("row")).alias("cohort")
    )
    # Entities that appear in exactly the same documents have identical counts, so score them as one
    # cohort. This avoids joining a list of addresses to its own terms once per address.
    cohorts = (
        join_salted(
            mentions,
            materialize(entity_stats, "entities"),
            ["entity"],
            salt=xxhash64("row"),
        )
        .drop("entity")
        .distinct()
    )
    cooccurrences = materialize(
        pii_docs.select("row", _extract_terms(clean_text("doc.text")).alias("terms"))
        .join(cohorts, "row")
        .withColumn("term", explode("terms"))
        .groupBy("cohort", "with_entity", "term")
        .agg(count("*").alias("with_both")),
        "pairs",
    )
    doc_freqs = (
        docs.select(explode(_extract_terms(clean_text())).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    prior = col("with_entity") / max(docs.count(), 1)
    pseudocount = (col("with_both") == 1).cast("int")
    information_content = -log(prior)
    pmi = information_content + log(
        (col("with_both") + pseudocount * prior) / (col("with_term") + pseudocount)
    )
    return (
        join_salted(
            cooccurrences,
            materialize(doc_freqs, "terms"),
            ["term"],
            salt=xxhash64("cohort"),
        )
        .groupBy("term")
        .agg(F.max(try_divide(pmi, information_content)).alias("disclosure"))
    )


def _find_redaction_spans(
    text: Column, entities: Column, term_scores: Column, policy: RedactionPolicy
) -> Column:
    """Return the entity spans plus any revealing-term spans not covered by an entity."""

    def classify_term(word: Column) -> Column:
        category = when(word.rlike(r"\p{N}"), "number").when(
            word.rlike(r"^\p{Lu}"), "name"
        )
        return let(
            try_element_at(term_scores, lower(word)),
            lambda disclosure: when(disclosure >= policy.remove_at, "removed").when(
                disclosure.isNotNull(), category.otherwise("term")
            ),
        )

    def drop_covered_terms(sorted_spans: Column) -> Column:
        return let(
            spans.running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: span.kind.isin(*spans.PII_PATTERNS)
                | (span.end > max_ends[i]),
            ),
        )

    all_spans = spans.in_order(
        concat(entities, spans.find_spans(text, TERM_PATTERN, classify_term))
    )
    return when(term_scores.isNull(), entities).otherwise(
        let(all_spans, drop_covered_terms)
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact entities and revealing terms in each full text, adding `spans` and `sanitised`.

    Null or empty text has no spans and is unchanged, as is text without entities or revealing
    terms. All rows are preserved, and duplicates count as separate documents; ids are not used.
    An entity that appears in every document carries no information, so no term discloses it.
    """
    text = clean_text("doc.text")
    doc_structs = docs.select(struct("*").alias("doc"))
    annotated_docs = doc_structs.withColumn("entities", spans.find_entity_spans(text))
    pii_docs = materialize(
        annotated_docs.filter(size("entities") > 0).withColumn(
            "row", monotonically_increasing_id()
        ),
        "exposed",
    )
    threshold = min(policy.generalise_at, policy.remove_at)
    revealing_terms, n_revealing = materialize_with_metric(
        _compute_disclosure_scores(docs, pii_docs).filter(
            col("disclosure") >= threshold
        ),
        "revealing",
        count("*"),
    )

    # Hash collisions on the join key are harmless, since each text looks up only its own terms.
    keyed_docs = doc_structs.withColumn("key", xxhash64(text))
    terms = keyed_docs.select("key", explode(_extract_terms(text)).alias("term"))
    if n_revealing <= BROADCAST_TERMS:
        matches = terms.join(broadcast(revealing_terms), "term")
    else:
        matches = join_salted(terms, revealing_terms, ["term"])
    term_scores = map_from_entries(collect_set(struct("term", "disclosure")))
    scores_by_key = materialize(
        matches.groupBy("key").agg(term_scores.alias("revealing")), "hits"
    )

    def apply_redactions(sorted_spans: Column) -> Column:
        masked = when(size(sorted_spans) > 0, spans.mask_spans(text, sorted_spans))
        sanitised = masked.otherwise(col("doc.text"))
        return (
            col("doc")
            .withField("spans", sorted_spans)
            .withField("sanitised", sanitised)
        )

    all_spans = _find_redaction_spans(text, col("entities"), col("revealing"), policy)
    return (
        join_salted(keyed_docs, scores_by_key, ["key"], "left")
        .withColumn("entities", spans.find_entity_spans(text))
        .select(let(all_spans, apply_redactions).alias("doc"))
        .select("doc.*")
    )
