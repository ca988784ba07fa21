"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only built-in Spark functions.

Text is split into *clauses* at line breaks and punctuation, and every run of consecutive clauses is a *passage*. This
makes matching independent of line wrapping, comment markers and surrounding text. If a passage with n bigrams and a
template with m share c of them, counting duplicates, their coefficient is 2c / (n + m). Since c <= min(n, m), only
templates of similar size are compared, and only passages whose bigrams are mostly in the template vocabulary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.expressions import literal, named_columns
from fairweather.llm.licence_templates import standard_templates
from fairweather.operators.columns import derive_columns, derive_without_inlining
from fairweather.operators.joins import join_summary

# Limited because the templates are broadcast and their bigrams become literals in the query plan.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# A negation followed by a grant word invalidates a notice. The "t" comes from contractions such as "isn't".
_NEGATIONS = ("not", "never", "longer", "t")
_GRANTS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "provided",
    "covered",
    "under",
)

_WORD = literal(r"[\p{L}\p{N}]++(?:(?<=[0-9])\.[0-9]++)*+")
_CLAUSE_END = literal(
    rf"\n(?<!\b(?:{'|'.join(_NEGATIONS)})\r?\n)|[.!?,;][ \t]|:(?<!identifier:)[ \t]"
)
_ZERO_AFTER_VERSION = literal(r"\.0(?<=[0-9]\.0)(?![0-9])")


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each input row's ``doc_id``, highest-weight ``licence`` with its ``dice``, and all matched ``licences``.

    Unmatched documents, including null or empty ones, get nulls and an empty list. Rows with the same id, including
    null, are treated as one document. Ties go to the licence that sorts first. Texts are never truncated, other
    columns are ignored, and empty input returns no rows.
    """
    best = "min(struct(-weight, licence, dice))"
    columns = named_columns(
        licence=f"{best}.licence",
        dice=f"{best}.dice",
        licences="array_sort(collect_set(licence))",
    )
    summary = match_passages(docs, templates, min_dice).groupBy("doc_id").agg(*columns)
    return join_summary(docs.select("doc_id"), summary, ["doc_id"], "left").selectExpr(
        "doc_id", "licence", "dice", "coalesce(licences, array()) AS licences"
    )


def match_passages(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return passages matching a licence: ``doc_id``, ``first`` and ``last`` word index, ``licence`` and ``dice``.

    Case, punctuation, the spelling of "licence" and a version's trailing ".0" are ignored. A passage must reach
    ``min_dice`` and must not negate the grant. To exclude passing mentions, it must also contain the template's version
    and its "under" bigram or, if the template has no "under", the word after the version.

    A match's ``weight`` is its shared bigram count times its coefficient, so a short phrase never outranks a full text.
    The highest-weight match is kept per licence and start word. Matches that overlap a higher-weight match are then
    dropped: first within each licence, which gives each statement its correct span, and then across licences.

    Args:
        templates: (licence, text) pairs. Defaults to ``standard_templates``. A number is treated as the version if it
            also appears in the licence identifier.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    # Minimum fraction of either side's bigrams that a match must share, with a tolerance for rounding.
    min_overlap = min_dice / (2 - min_dice) - 1e-9
    templates_df = _template_bigrams(
        docs.sparkSession, standard_templates() if templates is None else templates
    )
    vocabulary, max_template_size = templates_df.selectExpr(
        "flatten(collect_list(bigrams))", "coalesce(max(size(bigrams)), 1)"
    ).first()
    passages = _find_candidate_passages(
        docs,
        sorted(set(vocabulary)),
        int(max_template_size / min_overlap),
        literal(min_overlap),
    )

    min_size, max_size = (
        f"size(wording) {operator} {literal(min_overlap)}" for operator in "*/"
    )
    with_bounds = derive_columns(
        templates_df.drop("bigrams"),
        least=f"ceil({min_size})",
        most=f"floor({max_size})",
    )
    bucketed_templates = with_bounds.selectExpr(
        "*",
        f"explode(sequence({_size_bucket('least')}, {_size_bucket('most')})) AS size_class",
    )
    join_condition = F.expr(
        f"{_size_bucket('size(passage)')} = size_class AND size(passage) BETWEEN least AND most"
    )
    candidates = passages.join(F.broadcast(bucketed_templates), join_condition)
    with_overlap = derive_without_inlining(
        candidates, "shared", "size(array_intersect(passage, wording))"
    )
    negated_grants = ", ".join(
        _first_occurrence(f"'{negation}'", f"'{grant}'")
        for negation in _NEGATIONS
        for grant in _GRANTS
    )
    matches = derive_columns(
        with_overlap, dice="2 * shared / (size(passage) + size(wording))"
    ).where(
        f"""dice >= {literal(float(min_dice))} AND size(array_except(required, passage)) = 0
            AND NOT arrays_overlap(array_except(passage, wording), array({negated_grants}))"""
    )
    return _resolve_overlapping_matches(matches, int(max_template_size / min_overlap))


def _template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return ``licence``, ``bigrams``, their multiset ``wording`` and ``required`` bigrams. Skip one-word templates."""
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates must hold from 1 to {MAX_TEMPLATE_CHARACTERS} characters"
        )
    rows = ", ".join(
        f"({literal(licence)}, {literal(text)})" for licence, text in templates
    )
    texts = spark.sql(f"VALUES {rows} AS templates(licence, text)")
    tokenized = derive_columns(texts, words=_words(_normalise_text("text"))).where(
        "size(words) > 1"
    )
    pairs = "transform(slice(words, 2, size(words)), (word, place) -> struct(words[place] AS first, word AS second))"
    identifier_words = _words(_normalise_text("licence"))

    def find_first_pair(predicate: str) -> str:
        return f"get(filter({pairs}, pair -> {predicate}), 0)"

    def is_version(word: str) -> str:
        return f"{word} RLIKE '^v?[0-9]' AND array_contains({identifier_words}, trim(LEADING 'v' FROM {word}))"

    context_pair = f"coalesce({find_first_pair("pair.first = 'under'")}, {find_first_pair(is_version('pair.first'))})"
    required_pairs = f"array_compact(array({find_first_pair(is_version('pair.second'))}, {context_pair}))"
    required_hashes = f"transform({required_pairs}, pair -> {_first_occurrence('pair.first', 'pair.second')})"
    hashed = derive_without_inlining(
        derive_without_inlining(tokenized, "hashes", _hashes("words")),
        "bigrams",
        _bigrams("hashes"),
    )
    return hashed.select(
        "licence",
        "bigrams",
        *named_columns(wording=_occurrences("bigrams"), required=required_hashes),
    )


def _find_candidate_passages(
    docs: DataFrame, vocabulary: list[int], max_bigrams: int, min_overlap: str
) -> DataFrame:
    """Return passages of up to ``max_bigrams`` bigrams, with at least a ``min_overlap`` fraction in the vocabulary.

    No other passage can match, and ordinary prose yields very few candidates. Passages whose first clause has no
    vocabulary bigram are also excluded, since they score higher without that clause.
    """
    clauses = f"transform(split({_normalise_text('text')}, {_CLAUSE_END}), clause -> {_hashes(_words('clause'))})"
    in_vocabulary = f"bigrams[place] IN ({', '.join(f'{bigram}L' for bigram in vocabulary) or 'NULL'})"
    column_exprs = {
        "clauses": clauses,
        "hashes": "flatten(clauses)",
        "bigrams": _bigrams("hashes"),
        # For each word, count the words remaining in its clause and the vocabulary bigrams that start before it.
        "to_go": "flatten(transform(filter(clauses, words -> size(words) > 0), words -> sequence(size(words) - 1, 0)))",
        "lasts": "filter(transform(to_go, (more, place) -> IF(more = 0, place, -1)), place -> place >= 0)",
        "known": f"filter(sequence(-1, size(bigrams)), place -> IF(place IN (-1, size(bigrams)), true, {in_vocabulary}))",
        "before": "flatten(transform(slice(known, 2, size(known)), (place, n) -> array_repeat(n, place - known[n])))",
    }
    df = docs.select("doc_id", "text", *named_columns(digest="xxhash64(text)"))
    for name, expression in column_exprs.items():
        df = derive_without_inlining(df, name, expression)

    has_known_bigram = (
        "before[least(clause.last + 1, size(bigrams))] > before[clause.first]"
    )
    clause_spans = "transform(lasts, (last, n) -> struct(n AS n, IF(n = 0, 0, lasts[n - 1] + 1) AS first, last AS last))"
    length = "(last - clause.first)"
    is_candidate = f"{length} BETWEEN 1 AND {max_bigrams} AND before[last] - before[clause.first] >= {length} * {min_overlap}"
    ends = (
        f"filter(slice(lasts, clause.n + 1, {max_bigrams + 1}), last -> {is_candidate})"
    )
    candidate_spans = f"transform(filter({clause_spans}, clause -> {has_known_bigram}), clause -> struct(clause.first, {ends} AS ends))"
    longest_passage = "slice(bigrams, one.first + 1, array_max(one.ends) - one.first)"
    spans_with_bigrams = f"transform(filter({candidate_spans}, one -> size(one.ends) > 0), one -> struct(one.first, one.ends, {longest_passage}))"
    starts = df.selectExpr(
        "doc_id", "digest", f"inline({spans_with_bigrams}) AS (first, ends, bigrams)"
    )
    exploded = derive_columns(
        derive_without_inlining(starts, "longest", _occurrences("bigrams")),
        last="explode(ends)",
    )
    return exploded.select(
        "doc_id",
        "digest",
        "first",
        "last",
        *named_columns(passage="slice(longest, 1, last - first)"),
    )


def _resolve_overlapping_matches(matches: DataFrame, max_bigrams: int) -> DataFrame:
    """Drop matches that overlap a higher-weight match, comparing only those that start nearby in the same text."""
    best_match = (
        "min(struct(-shared * dice AS minus_weight, licence, first, last, dice))"
    )
    best_matches = matches.groupBy("doc_id", "digest", "first", "licence").agg(
        *named_columns(match=best_match)
    )
    window_spec = f"PARTITION BY doc_id, digest ORDER BY first RANGE BETWEEN {max_bigrams} PRECEDING AND {max_bigrams} FOLLOWING"
    supersedes_match = (
        "rival < match AND rival.first <= match.last AND match.first <= rival.last"
    )
    for scope_condition in ("rival.licence = licence", "true"):
        with_neighbours = derive_columns(
            best_matches, rivals=f"collect_list(match) OVER ({window_spec})"
        )
        best_matches = with_neighbours.where(
            f"NOT exists(rivals, rival -> {scope_condition} AND {supersedes_match})"
        ).drop("rivals")
    return best_matches.selectExpr(
        "doc_id",
        "first",
        "match.last",
        "match.licence",
        "match.dice",
        "-match.minus_weight weight",
    )


def _normalise_text(text: str) -> str:
    return f"regexp_replace(replace(lower({text}), 'licenc', 'licens'), {_ZERO_AFTER_VERSION}, '')"


def _words(text: str) -> str:
    return f"regexp_extract_all({text}, {_WORD}, 0)"


def _hashes(words: str) -> str:
    return f"transform({words}, word -> xxhash64(word))"


def _bigrams(hashes: str) -> str:
    return f"transform(slice({hashes}, 2, size({hashes})), (word, place) -> xxhash64({hashes}[place], word))"


def _occurrences(bigrams: str) -> str:
    """Hash each bigram with its occurrence index, so that set intersection behaves as multiset intersection."""
    occurrence_index = f"place - size(array_remove(slice({bigrams}, 1, place), bigram))"
    return (
        f"transform({bigrams}, (bigram, place) -> xxhash64(bigram, {occurrence_index}))"
    )


def _first_occurrence(first_word: str, second_word: str) -> str:
    return f"xxhash64(xxhash64(xxhash64({first_word}), xxhash64({second_word})), 0)"


def _size_bucket(size: str) -> str:
    """Bucket a size by its bit length, which turns the range join on size into an equi-join."""
    return f"length(bin({size}))"
