import pytest

from saleclock.llm import jobs
from saleclock.llm.licenses import scan_licenses, train_license_model
from tests.compare import rows_by_key, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic license notices and negative examples, all worded differently from the templates.
HELD_OUT_EXAMPLES = {
    "Our code is released under the terms of the MIT license; see the file for details.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "This library is distributed under the BSD 3-Clause License.": "BSD",
    "The tool is published under the GNU General Public License v3 or later.": "GPL",
    "These bindings are licensed under the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by a reader, licensed under CC BY 4.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "The slides are licensed under a Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "The author died long ago, so the work is in the public domain.": "public-domain",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The MIT campus lies on the river.": None,
    "Apache helicopters flew over the public square.": None,
    "You need a license to fish here, and the rights of way are marked.": None,
    "This project is licensed under the Frobnitz License.": None,
    "The album was released under a different title.": None,
}
INJECTED_LICENSES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(
        documents(spark, [(n, generate_prose(n, 200)) for n in range(100)])
    )


def test_classifies_held_out_examples(spark, model):
    rows = [
        (n, f"{generate_prose(n, 30)}\n{text}\n{generate_prose(-n, 9)}")
        for n, text in enumerate(HELD_OUT_EXAMPLES)
    ]
    actual = sorted_tuples(
        scan_licenses(documents(spark, rows), model), "doc_id", "families"
    )
    assert {
        text: families for text, (_, families) in zip(HELD_OUT_EXAMPLES, actual)
    } == {
        text: [family] if family else [] for text, family in HELD_OUT_EXAMPLES.items()
    }


def test_locates_notice_and_requires_template_match(spark, model):
    docs = documents(spark, [(1, "Été\n\n  Released under\nthe MIT License.\n\nend")])
    (row,) = scan_licenses(docs, model, line_breaks=2).collect()
    (notice,) = row.notices
    assert (row.n_paragraphs, notice.paragraph, notice.start, notice.stop) == (
        3,
        1,
        9,
        39,
    )
    assert notice.probability > 0.9 and notice.similarity == 1
    (row,) = scan_licenses(docs, model, min_similarity=1.1, line_breaks=2).collect()
    assert row.families == [] and not row.notices[0].confirmed


def test_handles_edge_case_rows(spark):
    licensed_text = f"{EDGE_CASE_TEXTS[-1]}\nAll rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, licensed_text),
        (20, licensed_text),
        (20, licensed_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scanned_df = scan_licenses(docs, train_license_model(docs))
    assert sorted_tuples(scanned_df.where("size(families) > 0"), "doc_id") == [
        (None,),
        (20,),
        (20,),
    ]
    assert sorted_tuples(scanned_df.where("n_paragraphs = 0"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert scan_licenses(docs.limit(0), train_license_model(docs.limit(0))).count() == 0


def test_classifies_sample_corpus_with_high_confidence(spark, sample_dir, sample_texts):
    report = rows_by_key(jobs.license_report(spark, sample_dir), "doc_id")
    for doc_id, text in sample_texts.items():
        expected = {
            family
            for phrase, family in INJECTED_LICENSES.items()
            if phrase.lower() in text.lower()
        }
        assert expected <= set(report[doc_id]["families"])
        assert expected or report[doc_id]["license"] == "unknown" or "icense" in text
    probabilities = [row["probability"] for row in report.values() if row["families"]]
    assert len(probabilities) > 10 and sum(probabilities) / len(probabilities) > 0.9
