"""License notice detection: a classifier predicts the family and template matching confirms it.

The model is fitted on a bounded sample and is about a megabyte in size. The scan then classifies
every paragraph of every document in one pass, without a shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    explode,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    split,
    xxhash64,
)

from saleclock.llm.arrays import byte_view
from saleclock.llm.columns import select_id_and_text
from saleclock.llm.license_model import (
    SEPARATORS,
    LicenseModel,
    fit_model,
    extract_paragraph_features,
)
from saleclock.llm.license_templates import TEMPLATES
from saleclock.llm.tasks import Batches, Columns, map_batches, split_batches_by_bytes
from saleclock.llm.words import Words, find_words

# Maximum characters per sampled paragraph, which bounds the size of the sample.
MAX_EXAMPLE_LENGTH = 2000

_NOTICE_SCHEMA = (
    "struct<paragraph: long, start: long, stop: long, family: string, probability: double,"
    " similarity: double, confirmed: boolean>"
)


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    sample_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Fit the classifier on (family, text) templates and up to `sample_paragraphs` of the corpus.

    The corpus supplies unknown-class examples and context for data augmentation. It may be empty.
    """
    texts = select_id_and_text(docs)
    hash_bucket = pmod(
        xxhash64("doc_id", "text", lit(seed)), lit(max(1, texts.count()))
    )
    sample = (
        texts.where(hash_bucket < sample_paragraphs)
        .select(explode(split(make_valid_utf8("text"), "\n")).alias("paragraph"))
        .where(length("paragraph").between(1, MAX_EXAMPLE_LENGTH))
        .distinct()
        .orderBy(xxhash64("paragraph", lit(seed)))
        .limit(sample_paragraphs)
    )
    return fit_model(templates, [row.paragraph for row in sample.collect()], seed)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.5,
    line_breaks: int = 1,
) -> DataFrame:
    """Return each row's `doc_id`, `n_paragraphs`, license `notices` and confirmed `families`.

    A notice is a paragraph whose unknown-class probability is below 0.5. Each notice has its
    paragraph index, `start` and `stop` offsets in UTF-8 bytes, the most likely `family` with its
    `probability`, and its `similarity` to that family's templates. It is `confirmed` if the
    similarity is at least `min_similarity`. At least `line_breaks` newlines between two words end
    a paragraph; use 2 for hard-wrapped text.

    Texts are scanned in full. A text that is null or has no words has no paragraphs. Rows are
    scanned independently, regardless of id. Other columns are ignored, and empty input produces
    empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            counts, notices = _scan_texts(
                batch["text"], broadcast_model.value, min_similarity, line_breaks
            )
            yield {
                "doc_id": batch["doc_id"],
                "n_paragraphs": counts,
                "notices": notices,
            }

    schema = f"doc_id long, n_paragraphs long, notices array<{_NOTICE_SCHEMA}>"
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    families = sort_array(array_distinct(confirmed["family"]))
    return map_batches(select_id_and_text(docs), scan_batches, schema).withColumn(
        "families", families
    )


def _scan_texts(
    texts: pa.Array, model: LicenseModel, min_similarity: float, line_breaks: int
) -> tuple[np.ndarray, list[list[dict]]]:
    data, offsets = byte_view(texts)
    words = find_words(texts, SEPARATORS)
    paragraph_starts = _find_paragraph_starts(data, words, line_breaks)
    first_paragraphs = np.searchsorted(paragraph_starts, words.first)
    features = extract_paragraph_features(model.ngrams, words.hashes, paragraph_starts)
    probabilities = model.probabilities(features)

    notices = [[] for _ in range(len(texts))]
    for paragraph in np.flatnonzero(probabilities[:, 0] < 0.5):
        row = np.searchsorted(first_paragraphs, paragraph, "right") - 1
        predicted_class = 1 + probabilities[paragraph, 1:].argmax()
        similarity = model.similarity(features, paragraph, predicted_class)
        notices[row].append(
            {
                "paragraph": paragraph - first_paragraphs[row],
                "start": words.starts[paragraph_starts[paragraph]] - offsets[row],
                "stop": words.ends[paragraph_starts[paragraph + 1] - 1] - offsets[row],
                "family": model.classes[predicted_class],
                "probability": round(
                    float(probabilities[paragraph, predicted_class]), 4
                ),
                "similarity": round(similarity, 4),
                "confirmed": similarity >= min_similarity,
            }
        )
    return np.diff(first_paragraphs), notices


def _find_paragraph_starts(
    data: np.ndarray, words: Words, line_breaks: int
) -> np.ndarray:
    """Return the index of each paragraph's first word, followed by the total word count."""
    next_word = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    line_starts, newline_counts = np.unique_counts(next_word)
    return np.union1d(words.first, line_starts[newline_counts >= line_breaks])
