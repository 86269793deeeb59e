"""Score texts for toxicity by their most abusive clause, using a grammar whose lexicon and weights are fit to labels."""

import dataclasses
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    substring_index,
    when,
)

from tallyweir.functions.columns import ColumnOrName
from tallyweir.llm.abuse_grammar import STEM_WILDCARD, Grammar, is_reading
from tallyweir.llm.batches import map_texts, with_struct_fields
from tallyweir.llm.sampling import labelled_sample
from tallyweir.runtime import materialize

_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
_CLAUSE_END_PATTERN = r'[.!?;\n]+["”»]?|\bbut\b'
# Matches a quotation closed on the same line (captured and kept) or an unbalanced quotation mark (removed).
_QUOTE_PATTERN = r'(["“„«][^"“”„«»\n]*["”“»])|["“”„«»]'
_FINDING_SCHEMA = "score double, pattern string, clause string"
_BATCH_BYTES = 4 << 20
_STEM_LENGTHS = range(4, 11)
# Prior strength of the default weights, as a pseudo-count of labelled documents. A context weight applies to all
# words, so it needs far more evidence to change.
_WORD_PRIOR, _CONTEXT_PRIOR = 2, 100
_FITTED_CONTEXTS = ("threat", "reported", "negated")
_MIN_EPITHET_EXAMPLES = 2


class ClauseScorer:
    """Scores the clauses of a batch with a grammar, after prefiltering them with a single regex of all cue words."""

    def __init__(self, grammar: Grammar):
        self._table = grammar.compiled()
        self._lexicons = {"insult": grammar.insults, "epithet": grammar.epithets}
        self._classes = {
            word: word_class
            for word_class, words in grammar.function_words.items()
            for word in words
        }
        self._stem_lengths = sorted(
            {len(term) - 1 for term in grammar.insults if term.endswith(STEM_WILDCARD)}
        )
        cues = [
            term.removesuffix(STEM_WILDCARD)
            for term in (*grammar.insults, *grammar.function_words["harm"])
        ]
        self._any_cue = "|".join(map(regex.escape, sorted(cues)))
        punctuation = [
            *grammar.function_words["quote"],
            *grammar.function_words["pause"],
        ]
        self._tokens = regex.compile(
            "|".join([_WORD_PATTERN, *map(regex.escape, punctuation)])
        )

    def findings(self, texts: pa.Array) -> pa.StructArray:
        """Return the score, matched pattern and text of each document's top-scoring clause. Ties go to the first."""
        scores = np.zeros(len(texts))
        patterns = [None] * len(texts)
        top_clauses = [None] * len(texts)
        for row_idx, clause in self._suspect_clauses(texts):
            score, outputs = self._table.best_path(
                map(self._alternatives, self._tokens.findall(clause))
            )
            if score > scores[row_idx]:
                scores[row_idx], top_clauses[row_idx] = score, clause.strip()
                patterns[row_idx] = " ".join(next(filter(is_reading, outputs)))
        columns = [
            scores,
            pa.array(patterns, pa.string()),
            pa.array(top_clauses, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "pattern", "clause"])

    def unaimed_terms(self, texts: pa.Array) -> pa.Array:
        """Return each text's untargeted insults: those in clauses that don't address the listener."""
        terms_per_text = [set() for _ in range(len(texts))]
        for row_idx, clause in self._suspect_clauses(texts):
            words = self._tokens.findall(clause)
            if "target" not in map(self._classes.get, words):
                terms_per_text[row_idx].update(
                    term for word in words for term in self._terms(word)
                )
        return pa.array(
            [
                sorted(terms & self._lexicons["insult"].keys())
                for terms in terms_per_text
            ],
            pa.list_(pa.string()),
        )

    def _suspect_clauses(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        lowercased = pc.utf8_lower(texts)
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(lowercased, self._any_cue)
        )
        cleaned = pc.replace_substring_regex(
            lowercased.take(candidate_indices), _QUOTE_PATTERN, r"\1"
        )
        clauses = pc.split_pattern_regex(
            pc.replace_substring(cleaned, "’", "'"), _CLAUSE_END_PATTERN
        )
        has_cue = pc.match_substring_regex(clauses.flatten(), self._any_cue)
        row_indices = candidate_indices.take(
            clauses.value_parent_indices().filter(has_cue)
        )
        return zip(
            row_indices.to_pylist(), clauses.flatten().filter(has_cue).to_pylist()
        )

    def _terms(self, word: str) -> list[str]:
        return [word, *(word[:length] + STEM_WILDCARD for length in self._stem_lengths)]

    def _alternatives(self, word: str) -> list[tuple[str, float]]:
        """Return a word's weighted symbols. Insults also get a plain symbol, so the grammar can choose among several."""
        terms = self._terms(word)
        weights = {
            kind: max(lexicon.get(term, 0) for term in terms)
            for kind, lexicon in self._lexicons.items()
        }
        return [
            (self._classes.get(word, "word"), 1.0),
            *((kind, weight) for kind, weight in weights.items() if weight),
        ]


def score_toxicity(
    docs: DataFrame, grammar: Grammar, text: ColumnOrName = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and the ``pattern`` and lowercased ``clause`` that produced it, without a shuffle.

    The score depends only on the text and covers all its clauses. Null, empty and unmatched texts get a score of 0 and
    a null pattern and clause. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    return with_struct_fields(docs, _score_text(text, grammar))


def drop_toxic(
    docs: DataFrame,
    grammar: Grammar,
    threshold: float = 0.5,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, unchanged.

    Texts are scored in full, and null and empty texts are kept. Duplicate rows are all kept or all dropped. Input
    columns may have any names. Empty input gives empty output.
    """
    scored_df = docs.select(
        struct("*").alias("row"), _score_text(text, grammar).alias("finding")
    )
    return scored_df.filter(col("finding.score") < threshold).select("row.*")


def fit_grammar(
    docs: DataFrame,
    labels: DataFrame,
    grammar: Grammar | None = None,
    max_examples: int = 20_000,
    min_precision: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> Grammar:
    """Fit a grammar (English by default) to at most ``max_examples`` labelled documents, where label 1 means toxic.

    A word or stem in any language is added to the insult lexicon if at least ``min_precision`` of its documents are
    toxic and neither chance nor other insults explain this. A stem has four to ten letters and must end where words in
    toxic documents diverge, so "pathetic" alone does not generalize to "pathway". All candidates are streamed to the
    driver, and only accepted terms are kept in memory. Each insult is then re-estimated on its untargeted uses and
    becomes an epithet if those are also toxic, so evidence for one word never lifts the target requirement for another.
    Finally, each context weight moves towards the toxic rate of the documents whose score it determines. Null labels
    are ignored, conflicting labels resolve to 1, and duplicates count once. Without labels, the grammar is unchanged.
    """
    grammar = grammar or Grammar()
    sample_df = materialize(
        labelled_sample(docs, labels, col(label) == 1, max_examples, key, text)
    )
    n_examples, n_toxic = sample_df.agg(count("*"), count_if("flagged")).first()
    min_support = _min_significant_support(n_toxic, n_examples)

    is_known = col("term").isin(list(grammar.insults))
    support = size("toxic_examples")
    is_predictive = (support >= min_support) & (
        support >= min_precision * (support + col("n_clean"))
    )
    candidates_df = _compute_term_stats(sample_df).filter(
        is_known | (is_predictive & col("is_attested"))
    )
    smoothed_precision = _posterior_mean(0.5, support, support + col("n_clean"))
    candidates_df = candidates_df.drop("is_attested").orderBy(
        ~is_known, -smoothed_precision, -support, "term"
    )
    grammar = dataclasses.replace(
        grammar,
        insults=_fit_term_weights(candidates_df.toLocalIterator(), grammar.insults),
    )
    grammar = dataclasses.replace(
        grammar, epithets={**grammar.epithets, **_fit_epithets(sample_df, grammar)}
    )

    # A pattern's last tag lowers its score the most. With that weight divided out, scores sum to the expected toxic count.
    dominant_tag = substring_index("pattern", " ", -1)
    tag_stats_df = (
        score_toxicity(sample_df, grammar)
        .groupBy(dominant_tag)
        .agg(count_if("flagged"), F.sum("score"))
    )
    weights = dict(grammar.weights)
    for tag, n_flagged, score_sum in tag_stats_df.collect():
        if tag in _FITTED_CONTEXTS:
            weights[tag] = min(
                1.0,
                round(
                    _posterior_mean(
                        weights[tag],
                        n_flagged,
                        score_sum / weights[tag],
                        _CONTEXT_PRIOR,
                    ),
                    6,
                ),
            )
    return dataclasses.replace(grammar, weights=weights)


def _score_text(text: ColumnOrName, grammar: Grammar) -> Column:
    return map_texts(
        text, ClauseScorer(grammar).findings, _FINDING_SCHEMA, _BATCH_BYTES
    )


def _posterior_mean(
    prior: float,
    n_toxic: Column | int,
    n_examples: Column | float,
    strength: int = _WORD_PRIOR,
) -> float:
    return (n_toxic + strength * prior) / (n_examples + strength)


def _fit_epithets(sample_df: DataFrame, grammar: Grammar) -> dict[str, float]:
    """Return the smoothed toxic rate of each insult whose untargeted uses are toxic at least as often as expected."""
    terms = map_texts(
        "text", ClauseScorer(grammar).unaimed_terms, "array<string>", _BATCH_BYTES
    )
    occurrences_df = sample_df.select("flagged", terms.alias("terms")).select(
        "flagged", explode("terms").alias("term")
    )
    epithets = {}
    for term, n_toxic, n_examples in (
        occurrences_df.groupBy("term").agg(count_if("flagged"), count("*")).collect()
    ):
        expected_rate = grammar.insults[term] * grammar.weights["unaimed"]
        if n_toxic >= max(_MIN_EPITHET_EXAMPLES, expected_rate * n_examples):
            epithets[term] = _posterior_mean(expected_rate, n_toxic, n_examples)
    return epithets


def _min_significant_support(n_toxic: int, n_examples: int) -> int:
    """Return the minimum support at which the chance that all of a benign word's documents are toxic is below 1e-4."""
    return math.ceil(math.log(1e-4) / math.log((n_toxic + 1) / (n_examples + 2)))


def _compute_term_stats(sample_df: DataFrame) -> DataFrame:
    """For each word and stem, collect the ``toxic_examples`` containing it and count its clean uses as ``n_clean``.

    ``is_attested`` is true for whole words, and for stems with more than one continuation in the toxic examples.
    """
    words = array_distinct(
        regexp_extract_all(
            lower(replace("text", lit("’"), lit("'"))), lit(_WORD_PATTERN), 0
        )
    )
    occurrences_df = sample_df.select(
        explode(words).alias("word"),
        when(col("flagged"), col("example")).alias("toxic"),
    )
    stems = [
        when(
            F.length("word") >= length,
            concat(substring("word", 1, length), lit(STEM_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    ]
    terms_df = (
        occurrences_df.groupBy("word", "toxic")
        .count()
        .withColumn("term", explode(array("word", *stems)))
    )
    next_letter = when(
        col("toxic").isNotNull(), F.ascii(substring("word", F.length("term"), 1))
    )
    aggregations = [
        collect_set("toxic").alias("toxic_examples"),
        F.sum(when(col("toxic").isNull(), col("count")).otherwise(0)).alias("n_clean"),
        (
            ~col("term").endswith(STEM_WILDCARD)
            | (F.min(next_letter) < F.max(next_letter))
        ).alias("is_attested"),
    ]
    return terms_df.filter("term IS NOT NULL").groupBy("term").agg(*aggregations)


def _fit_term_weights(
    candidates: Iterable[Row], known_insults: Mapping[str, float]
) -> dict[str, float]:
    """Reweight known insults and greedily add new ones. Expects known terms first, then descending smoothed precision.

    A new term must cover at least as many uncovered toxic documents as it has clean uses, and occur in at least two that
    are covered by neither a known insult nor two new ones. It is also rejected if a single insult covers all, or all but
    one, of its documents. This excludes inflections of an accepted stem and benign words in heavily duplicated toxic text.
    """
    insults = dict(known_insults)
    covering_terms = defaultdict(list)
    for term, examples, n_clean in candidates:
        if term in known_insults or _adds_evidence(
            [covering_terms[example] for example in examples], n_clean, known_insults
        ):
            insults[term] = _posterior_mean(
                known_insults.get(term, 0.5), len(examples), len(examples) + n_clean
            )
            if insults[term] > 0.5:
                for example in examples:
                    covering_terms[example].append(term)
    return insults


def _adds_evidence(
    covering_terms: list[list[str]], n_clean: int, known_insults: Mapping[str, float]
) -> bool:
    """Check whether a term adds enough coverage, given the insults already accepted for each of its toxic documents."""
    n_uncovered = covering_terms.count([])
    n_weakly_covered = sum(
        len(terms) == 1 and terms[0] not in known_insults for terms in covering_terms
    )
    max_overlap = max(
        Counter(term for terms in covering_terms for term in terms).values(), default=0
    )
    return (
        n_uncovered >= n_clean
        and n_uncovered + n_weakly_covered >= 2
        and len(covering_terms) - max_overlap >= 2
    )
