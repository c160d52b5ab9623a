"""Redact personally identifiable information (PII) and the terms that could re-identify it.

The protected entities are the identifiers detected by `identifiers`. Masking an address is not
enough if the name next to it rarely occurs without that address. Corpus statistics are therefore
used to measure how much a term t discloses about an entity c (Sánchez and Batet, "C-sanitized",
2016):

    disclosure = PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log(p(c))

The score is 0 for an independent term and 1 for a term that uniquely identifies the entity. Each p
is a fraction of all documents. A term is scored against an entity if it appears in the entity's
context window at least once, or co-occurs with it in several distinct texts at any distance.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    ln,
    lower,
    map_from_entries,
    regexp_extract_all,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    zip_with,
)

from changeloom.frames import computed_once, ensure_parallelism
from changeloom.llm.identifiers import entity_of, find_identifier_spans, span
from changeloom.llm.lookups import LookupTable
from changeloom.llm.texts import (
    extract_span_texts,
    find_all,
    let,
    prefix_scan,
    text_or_empty,
)
from changeloom.sources.folders import materialize

TERM = "term"
REMOVED = "[REMOVED]"

_TERM_PATTERN = r"[\p{L}\p{M}]++|[0-9]++"


def coarser_number(term: Column) -> Column:
    """Mask the second half of a number's digits, e.g. `10115` becomes `10###`."""
    prefix_length = floor(length(term) / 2).cast("int")
    return when(
        term.rlike("^[0-9]"), rpad(left(term, prefix_length), length(term), "#")
    )


def make_generaliser(broader_terms: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a generaliser from a mapping of lower-case terms, falling back to `coarser_number`."""

    def generalise(term: Column) -> Column:
        term_map = create_map(
            *(lit(word) for pair in broader_terms.items() for word in pair)
        )
        return coalesce(
            term_map.cast("map<string, string>")[term], coarser_number(term)
        )

    return generalise


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which terms are sensitive and how they are replaced."""

    # Terms with a disclosure score at or above this value are sensitive.
    threshold: float = 0.9
    # Entity-term pairs found in fewer documents are treated as noise. Defaults to 1 because most
    # people appear in a corpus only once.
    min_documents: int = 1
    # Context window size, in terms on each side of an entity. Terms inside the window need only
    # one co-occurrence to be scored; terms outside it need `min_texts`.
    window: int = 10
    # Maps a lower-case term to a broader term, or to null if there is none.
    generalise: Callable[[Column], Column] = coarser_number
    # Any rare word can appear next to an entity once by chance. A text without identifiers thus
    # only discloses an entity if it contains a sensitive term that co-occurs with the entity in
    # `min_texts` distinct texts, or `min_terms` distinct sensitive terms for that entity, such as
    # a first and a last name.
    min_texts: int = 2
    min_terms: int = 2


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII, returning `doc_id`, `spans` and the `sanitised` text for each row of `docs`.

    Spans have `kind`, `start`, `end` and `replacement` fields and are sorted by start, then kind.
    Identifiers are replaced with a placeholder such as `[EMAIL]`. Sensitive terms (kind `TERM`) are
    replaced with their broader term, or with `REMOVED` if that is missing or also sensitive.

    Every document is scanned for sensitive terms. All of them are redacted in documents that
    contain an identifier. Elsewhere, only those that meet the evidence thresholds in `policy` are.

    Null text is treated as empty. Duplicate rows and rows with a null `doc_id` are processed and
    counted like any other. Other columns are ignored, and empty input produces an empty result.
    """
    texts = _texts_with_digest(docs)
    pii_texts = ensure_parallelism(materialize(_filter_texts_with_identifiers(texts)))
    sensitive_pairs = _score_disclosures(docs, pii_texts, policy).filter(
        col("disclosure") >= policy.threshold
    )
    replacement_lookup = LookupTable(
        _build_replacement_maps(texts, sensitive_pairs, policy), ["digest"]
    )
    replacements = when(size("identifiers") > 0, col("suspected")).otherwise(
        col("confirmed")
    )
    annotated = _with_identifier_spans(
        replacement_lookup.join_to(texts, "doc_id")
    ).withColumn("replacements", replacements)

    term_spans = transform(
        _find_term_spans(when(size("replacements") > 0, col("text")).otherwise("")),
        lambda term: term.withField("value", col("replacements")[term["value"]]),
    )
    identifier_spans = transform(
        "identifiers",
        lambda s: s.withField("value", concat(lit("["), upper(s["kind"]), lit("]"))),
    )
    spans = transform(
        sort_array(
            concat(
                identifier_spans,
                F.filter(term_spans, lambda term: term["value"].isNotNull()),
            )
        ),
        lambda s: struct(
            *(s[name].alias(name) for name in ("kind", "start", "end")),
            s["value"].alias("replacement"),
        ),
    )
    redacted_text = when(size("spans") > 0, _replace_spans(col("text"), col("spans")))
    return computed_once(annotated, "spans", spans).select(
        "doc_id", "spans", redacted_text.otherwise(col("text")).alias("sanitised")
    )


def compute_disclosure_scores(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute the `disclosure` score of each (`entity`, `term`) pair that co-occurs often enough.

    The underlying document counts are `n_both`, `n_entity` and `n_term`; `n_texts` is `n_both` with
    duplicate texts counted once. A broader term is counted wherever a term that maps to it occurs.
    """
    return _score_disclosures(
        docs, _filter_texts_with_identifiers(_texts_with_digest(docs)), policy
    )


def _texts_with_digest(docs: DataFrame) -> DataFrame:
    texts = ensure_parallelism(docs.select("doc_id", text_or_empty().alias("text")))
    return texts.withColumn("digest", unhex(sha2("text", 256)))


def _with_identifier_spans(texts: DataFrame) -> DataFrame:
    return computed_once(texts, "identifiers", find_identifier_spans(col("text")))


def _filter_texts_with_identifiers(texts: DataFrame) -> DataFrame:
    return _with_identifier_spans(texts).filter(size("identifiers") > 0)


def _score_disclosures(
    docs: DataFrame, pii_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    pairs = materialize(
        _count_entity_term_pairs(pii_texts, policy).filter(
            col("n_both") >= policy.min_documents
        )
    )
    entity_counts = pairs.filter("term IS NULL").select(
        "entity", col("n_both").alias("n_entity")
    )
    pairs = pairs.filter("term IS NOT NULL")
    vocabulary = _add_broader_terms(
        array_distinct(_extract_terms(text_or_empty())), policy
    )
    doc_terms = ensure_parallelism(docs.select("text")).select(
        explode(vocabulary).alias("term")
    )
    candidate_terms = LookupTable(pairs.select("term").distinct(), ["term"])
    term_counts = (
        candidate_terms.thin_out(doc_terms)
        .groupBy("term")
        .agg(count("*").alias("n_term"))
        .join(candidate_terms.rows, "term", "left_semi")
    )
    counts = LookupTable(entity_counts, ["entity"]).join_to(pairs, "term")
    counts = LookupTable(term_counts, ["term"]).join_to(counts, "entity")
    information_content = ln(lit(docs.count()) / col("n_entity"))
    pmi = information_content + ln(col("n_both") / col("n_term"))
    # An entity present in every document has zero information content, so its disclosure is 0.
    return counts.withColumn(
        "disclosure", coalesce(try_divide(pmi, information_content), lit(0.0))
    )


def _count_entity_term_pairs(
    pii_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Count `n_both` and `n_texts` per `entity` and `term`. Null-term rows hold entity totals."""

    def count_pairs(df: DataFrame) -> DataFrame:
        counts = count("*").alias("n_both"), count_distinct("digest").alias("n_texts")
        return df.groupBy("entity", "term").agg(*counts)

    is_frequent = col("n_texts") >= policy.min_texts
    window_counts = materialize(
        count_pairs(pii_texts.select("digest", inline(_co_occurrences(policy))))
    )
    frequent_entities = LookupTable(
        window_counts.filter(isnull("term") & is_frequent).select("entity"), ["entity"]
    )
    entities = array_distinct(transform("identifiers", entity_of))
    mentions = pii_texts.select("digest", explode(entities).alias("entity")).distinct()
    entities_per_text = (
        frequent_entities.join_to(mentions, "digest", "left_semi")
        .groupBy("digest")
        .agg(collect_list("entity").alias("entities"))
    )
    text = col("text")
    context_text = array_join(
        extract_span_texts(text, _gaps_between_spans(text, col("identifiers"))), " "
    )
    full_text_counts = count_pairs(
        LookupTable(entities_per_text, ["digest"])
        .join_to(pii_texts, "doc_id", "inner")
        .select(
            "digest",
            "entities",
            explode(_add_broader_terms(_extract_terms(context_text), policy)),
        )
        .select("digest", explode("entities").alias("entity"), col("col").alias("term"))
    )
    return (
        window_counts.unionByName(full_text_counts.filter(is_frequent))
        .groupBy("entity", "term")
        .agg(F.max("n_both").alias("n_both"), F.max("n_texts").alias("n_texts"))
    )


def _co_occurrences(policy: RedactionPolicy) -> Column:
    """Return a document's distinct entity-term pairs that co-occur within the context window."""

    def is_entity(token: Column) -> Column:
        return token.contains(":")

    def build_pairs(tokens: Column, token: Column, index: Column) -> Column:
        window_start = greatest(index - policy.window, lit(0))
        context = F.slice(
            tokens, window_start + 1, index - window_start + policy.window + 1
        )
        terms = _add_broader_terms(F.filter(context, lambda x: ~is_entity(x)), policy)
        entity_term_pairs = transform(
            concat(terms, array(lit(None).cast("string"))),
            lambda term: struct(token.alias("entity"), term.alias("term")),
        )
        return when(is_entity(token), entity_term_pairs)

    text = col("text")
    identifiers = col("identifiers")
    segment_tokens = zip_with(
        extract_span_texts(text, _gaps_between_spans(text, identifiers)),
        identifiers,
        lambda gap, next_identifier: concat(
            _extract_terms(gap), array(entity_of(next_identifier))
        ),
    )
    nested_pairs = let(
        array_compact(flatten(segment_tokens)),
        lambda tokens: transform(
            tokens, lambda token, index: build_pairs(tokens, token, index)
        ),
    )
    # Deduplicate by sorting to avoid the pairwise comparisons `array_distinct` makes on structs.
    return let(
        sort_array(flatten(array_compact(nested_pairs))),
        lambda pairs: F.filter(
            pairs, lambda pair, index: ~pair.eqNullSafe(get(pairs, index - 1))
        ),
    )


def _build_replacements(
    sensitive_pairs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each sensitive term as `member`, with its `replacement` and its entity `links`."""
    links = collect_list(struct("entity", "n_texts")).alias("links")
    term_links = materialize(sensitive_pairs.groupBy("term").agg(links))
    sensitive_lookup = LookupTable(
        term_links.select(col("term").alias("broader"), "term"), ["broader"]
    )
    terms = term_links.select(
        col("term").alias("member"),
        policy.generalise(col("term")).alias("broader"),
        "links",
    )
    replacement = coalesce(when(col("term").isNull(), col("broader")), lit(REMOVED))
    return sensitive_lookup.join_to(terms, "member").select(
        "member", replacement.alias("replacement"), "links"
    )


def _build_replacement_maps(
    texts: DataFrame, sensitive_pairs: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Build term-to-replacement maps for each text with sensitive terms, keyed by `digest`.

    `suspected` contains all of the text's sensitive terms. `confirmed` contains those with enough
    evidence to be redacted even if the text has no identifiers.
    """
    replacement_lookup = LookupTable(
        _build_replacements(sensitive_pairs, policy), ["member"]
    )
    vocabulary = array_distinct(_extract_terms(col("text")))
    doc_terms = texts.select("doc_id", "digest", explode(vocabulary).alias("member"))
    entry = struct("member", "replacement").alias("entry")
    has_evidence = (col("n_texts") >= policy.min_texts) | (
        size("entries") >= policy.min_terms
    )
    confirmed = when(col("has_evidence"), col("entry"))
    return (
        replacement_lookup.join_to(
            replacement_lookup.screen(doc_terms), struct("doc_id", "digest"), "inner"
        )
        .select("digest", entry, inline("links"))
        .groupBy("digest", "entity")
        .agg(collect_set("entry").alias("entries"), F.max("n_texts").alias("n_texts"))
        .select("digest", has_evidence.alias("has_evidence"), "entries")
        .select("digest", "has_evidence", explode("entries").alias("entry"))
        .groupBy("digest")
        .agg(
            map_from_entries(collect_set("entry")).alias("suspected"),
            map_from_entries(collect_set(confirmed)).alias("confirmed"),
        )
    )


def _find_term_spans(text: Column) -> Column:
    return transform(
        find_all(text, _TERM_PATTERN),
        lambda term: span(term["start"], term["end"], TERM, lower(term["value"])),
    )


def _extract_terms(text: Column) -> Column:
    raw_terms = regexp_extract_all(text, lit(_TERM_PATTERN), 0)
    return transform(raw_terms, lambda term: lower(term))


def _add_broader_terms(terms: Column, policy: RedactionPolicy) -> Column:
    def expand_terms(original_terms: Column) -> Column:
        broader_terms = transform(original_terms, lambda term: policy.generalise(term))
        return array_union(original_terms, array_compact(broader_terms))

    return let(terms, expand_terms)


def _gaps_between_spans(text: Column, spans: Column) -> Column:
    """Return the gaps before, between and after sorted `spans`. Overlaps give `end < start`."""
    return zip_with(
        array_prepend(prefix_scan(spans["end"], greatest), 0),
        array_append(spans["start"], length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text`. Overlapping spans are merged and use the first replacement."""

    def rebuild_text(gaps: Column) -> Column:
        replacements = zip_with(
            gaps,
            spans,
            lambda gap, s: when(gap["end"] >= gap["start"], s["replacement"]),
        )
        segments = zip_with(
            extract_span_texts(text, gaps),
            replacements,
            lambda a, b: concat_ws("", a, b),
        )
        return array_join(segments, "")

    return let(_gaps_between_spans(text, spans), rebuild_text)
