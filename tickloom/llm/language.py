"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three lowercase letters, with word boundaries
treated as letters. Frequency ties are broken by length, then by code points. The distance between a
document and a language is the sum of the out-of-place distances of the n-grams in the document's profile.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    isnotnull,
    row_number,
    struct,
)

from tickloom.errors import InputError
from tickloom.llm.tasks import (
    ship_package,
    iter_slices,
    sanitized_text,
    with_text_results,
)

UNDETERMINED = "und"
LANGUAGE_NGRAMS = 1000
DOCUMENT_NGRAMS = 400
MAX_LANGUAGES = 500

# An n-gram's code points are packed into one integer. The upper bits hold a group id: a text in a slice, or a language.
_ORDER, _LETTER_BITS = 3, 18
_LETTER_MASK = (1 << _LETTER_BITS) - 1
_WORD_BOUNDARY = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """The top `size` n-grams of each language, in descending order of frequency."""

    size: int
    grams: dict[str, np.ndarray]


def fit_profiles(
    labelled_df: DataFrame,
    size: int = LANGUAGE_NGRAMS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build an n-gram profile for each `lang` from the full `text` of its rows.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. The model
    is sent to every task, so more than `max_languages` languages raises `InputError`.
    """
    ship_package(labelled_df.sparkSession)
    texts = labelled_df.filter(isnotnull("lang")).select(
        "lang", sanitized_text().alias("text")
    )
    counts_df = texts.mapInArrow(_count_by_language, "lang string, gram long, n long")
    totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    top_ngrams_df = totals_df.withColumn("rank", rank).filter(col("rank") <= size)
    profiles_df = top_ngrams_df.groupBy("lang").agg(
        array_sort(collect_list(struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles_df.take(max_languages + 1)
    if len(profile_rows) > max_languages:
        raise InputError(f"lang has more than {max_languages} values")
    return LanguageProfiles(
        size,
        {lang: np.array(ngrams, np.uint64) for lang, ngrams in sorted(profile_rows)},
    )


def detect_language(
    docs: DataFrame, profiles: LanguageProfiles, document_grams: int = DOCUMENT_NGRAMS
) -> DataFrame:
    """Add `lang_pred`, the language whose profile is closest to the full `text`, and its `score`.

    The score is 1 for identical n-gram rankings and 0 if no n-gram is shared. Ties are broken by language
    name. Texts that are null or have no letters get `und` with score 0, as do all texts if `profiles`
    is empty. Rows are classified independently, and existing output columns are overwritten.
    """
    predict = partial(_predict_languages, _ProfileIndex(profiles), document_grams)
    return with_text_results(docs, predict, "lang_pred string, score double")


class _ProfileIndex:
    """Lookup index over the profiles: a sorted n-gram vocabulary and each language's indices into it."""

    def __init__(self, profiles: LanguageProfiles) -> None:
        self.size = profiles.size
        self.languages = list(profiles.grams)
        self.known = np.unique(
            np.concatenate([np.zeros(1, np.uint64), *profiles.grams.values()])
        )
        self._places = [
            self.known.searchsorted(ngrams) for ngrams in profiles.grams.values()
        ]

    def distances(self, ngrams: np.ndarray, ranks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the n-grams' out-of-place distances for each language, capped at `size`. Missing n-grams get `size`."""
        vocab_indices = self.known.searchsorted(ngrams, "right") - 1
        vocab_indices[self.known[vocab_indices] != ngrams] = 0
        for profile_indices in self._places:
            profile_ranks = np.full(len(self.known), -self.size)
            profile_ranks[profile_indices] = np.arange(len(profile_indices))
            yield np.minimum(np.abs(profile_ranks[vocab_indices] - ranks), self.size)


def _predict_languages(
    model: _ProfileIndex, document_grams: int, texts: pa.Array
) -> dict:
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    frequency_order = np.argsort((text_ids << 32) - counts, kind="stable")
    ngrams_per_text = np.bincount(text_ids, minlength=len(texts))
    ranks = np.arange(len(text_ids)) - (
        ngrams_per_text.cumsum() - ngrams_per_text
    ).repeat(ngrams_per_text)
    top_indices, ranks = (
        frequency_order[ranks < document_grams],
        ranks[ranks < document_grams],
    )
    text_ids, max_distances = (
        text_ids[top_indices],
        np.minimum(ngrams_per_text, document_grams) * model.size,
    )
    # The undetermined language is the last row, so argmin never picks it in a tie.
    distances = np.array(
        [
            *(
                np.bincount(text_ids, dist, len(texts))
                for dist in model.distances(ngrams[top_indices], ranks)
            ),
            max_distances,
        ]
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    language_indices = np.where(
        has_letter, distances.argmin(axis=0), len(model.languages)
    )
    return {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(language_indices),
        "score": has_letter
        * (max_distances - distances.min(axis=0))
        / np.maximum(max_distances, 1),
    }


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            languages = batch["lang"][row_slice].dictionary_encode()
            language_indices, ngrams, counts = _count_ngrams(
                batch["text"][row_slice], languages.indices.to_numpy()
            )
            columns = [
                languages.dictionary.take(language_indices),
                ngrams.view(np.int64),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "gram", "n"])


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return group ids, n-grams and counts for `texts`. Only trigrams are sorted; shorter n-grams are their prefixes."""
    padded = "".join(f" {text}  " for text in texts.to_pylist()) + "  "
    letters = _case_folding_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    keys = group_ids.astype(np.uint64).repeat(pc.utf8_length(texts).to_numpy() + _ORDER)
    for start in range(_ORDER):
        keys <<= _LETTER_BITS
        keys |= letters[start : start + len(keys)]
    keys.sort()
    counts, results = None, []
    for length in range(_ORDER, 0, -1):
        run_starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        counts = (
            np.diff(run_starts, append=len(keys))
            if counts is None
            else np.add.reduceat(counts, run_starts)
        )
        keys = keys[run_starts]
        ngram_bits = length * _LETTER_BITS
        ngrams = keys & ((1 << ngram_bits) - 1)
        is_valid = _is_within_word(ngrams, length)
        results.insert(
            0,
            (
                (keys[is_valid] >> ngram_bits).view(np.int64),
                ngrams[is_valid],
                counts[is_valid],
            ),
        )
        keys >>= _LETTER_BITS
    return tuple(map(np.concatenate, zip(*results)))


def _is_within_word(ngrams: np.ndarray, length: int) -> np.ndarray:
    if length == 3:
        return (ngrams >> _LETTER_BITS) & _LETTER_MASK != _WORD_BOUNDARY
    return ngrams != (
        _WORD_BOUNDARY
        if length == 1
        else _WORD_BOUNDARY << _LETTER_BITS | _WORD_BOUNDARY
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a code point table that lowercases letters and combining marks and maps the rest to `_WORD_BOUNDARY`."""
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint32)
    letters = [
        code
        for code in range(_LETTER_MASK)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    table[letters] = [ord(chr(code).lower()[0]) for code in letters]
    return table
