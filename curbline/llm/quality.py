"""Quality filters that reject highly repetitive documents.

Every metric is computed per document, so there is no shuffle and no hot key.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from curbline.llm.kernels.arrays import to_struct_array
from curbline.llm.kernels.repetition import compute_repetition_counts
from curbline.llm.kernels.words import iter_text_slices

_BASE_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet. The word-character fractions are from Rae et al. (2021), table A1."""

    min_words: int = 10
    repeat_words_percent: int = 20
    duplicate_lines: float = 0.20
    top_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    duplicate_ngrams: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def __post_init__(self):
        if any(n < 2 for n in (*self.top_ngrams, *self.duplicate_ngrams)):
            raise ValueError("An n-gram has at least two words.")

    def shares(self) -> dict[str, float]:
        """Return the maximum allowed fraction of word characters, keyed by metric name."""
        return {
            "dup_line_chars": self.duplicate_lines,
            **{
                f"top_{n}gram_chars": fraction
                for n, fraction in self.top_ngrams.items()
            },
            **{
                f"dup_{n}gram_chars": fraction
                for n, fraction in self.duplicate_ngrams.items()
            },
        }


def repetition_report(
    text: Column | str, limits: RepetitionLimits = RepetitionLimits()
) -> Column:
    """Return a struct of repetition counts and filter flags for the full text. Characters are code points within words.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters, and characters in ``#*$%&|<>``.
    - ``n_dup_lines``, ``dup_line_chars``: non-blank lines that duplicate an earlier line, and their characters.
    - ``n_repeat_words``: words within a 5-word window that occurs more than once, including its first occurrence.
    - ``top_{n}gram_chars``: the maximum of occurrences times characters over all repeated n-grams.
    - ``dup_{n}gram_chars``: characters within any repeated n-gram, each counted once.
    - ``base_failed``: the text has too few words, or too many of them are in repeated windows.
    - ``kept``: the text passes the base check and exceeds none of the character fractions in ``limits``.

    Null or blank text has zero counts, so it fails the minimum word count.
    """
    max_fractions = limits.shares()

    def evaluate_rules(texts: pa.Array) -> pa.StructArray:
        counts = compute_repetition_counts(
            texts, list(limits.top_ngrams), list(limits.duplicate_ngrams)
        )
        base_failed = counts["n_words"] < limits.min_words
        base_failed |= (
            100 * counts["n_repeat_words"]
            > limits.repeat_words_percent * counts["n_words"]
        )
        passed = ~base_failed
        for name, max_fraction in max_fractions.items():
            passed &= counts[name] <= max_fraction * counts["word_chars"]
        base_counts, coverage_counts = (
            {name: counts[name] for name in names}
            for names in (_BASE_COUNT_FIELDS, max_fractions)
        )
        return to_struct_array(
            **base_counts, base_failed=base_failed, kept=passed, **coverage_counts
        )

    def report(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                evaluate_rules(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    base_fields, coverage_fields = (
        ", ".join(f"{name} long" for name in names)
        for names in (_BASE_COUNT_FIELDS, max_fractions)
    )
    return arrow_udf(
        report, f"{base_fields}, base_failed boolean, kept boolean, {coverage_fields}"
    )(text)


def measure_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return ``doc_id`` and the :func:`repetition_report` fields for every row, including null or duplicate ids."""
    return docs.select(
        "doc_id", repetition_report("text", limits).alias("report")
    ).select("doc_id", "report.*")


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Keep whole rows whose ``text`` meets ``limits``, checking each independently. Null and empty texts are dropped."""
    return docs.filter(repetition_report("text", limits)["kept"])
