"""Test licence scanning against a naive phrase search and hand-evaluated SPDX expressions. All notices are synthetic."""

import re

import pytest

from creditloom.llm import queries
from creditloom.llm.licence_expressions import evaluate_restriction, parse_expression
from creditloom.llm.licences import LicencePolicy, scan_licences
from tests.llm import corpus

BASE_LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def compute_expected_report(doc_id: int | None, text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENCE_PHRASES.items()
    ]
    matches = [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def assert_report_matches(spark, data_dir):
    actual = queries.licence_report(spark, data_dir).collect()
    expected = [
        compute_expected_report(*row)
        for row in corpus.read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)


@pytest.mark.parametrize(
    ("text", "postfix", "restriction"),
    [
        ("mit", "mit", 0.1),
        ("mit or gpl-2.0+ and agpl-3.0-only", "mit gpl-2.0+ agpl-3.0-only and or", 0.1),
        (
            "(mit or gpl-2.0+) and agpl-3.0-only",
            "mit gpl-2.0+ or agpl-3.0-only and",
            0.7,
        ),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.45,
        ),
        (
            "cc-by-nc-sa-4.0 or licenseref-own. or mit",
            "cc-by-nc-sa-4.0 licenseref-own or",
            0.8,
        ),
        ("apache-2.0) */", "apache-2.0", 0.1),
        ("mpl-2.0\nor mit", "mpl-2.0", 0.4),
        pytest.param("(" * 5000 + "0bsd" + ")" * 5000, "0bsd", 0.0, id="deeply nested"),
    ],
)
def test_parses_and_evaluates_spdx_expressions(text, postfix, restriction):
    expression = parse_expression(text)
    assert expression.postfix == tuple(postfix.split())
    assert evaluate_restriction(
        expression.postfix, LicencePolicy().restriction_of
    ) == pytest.approx(restriction)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "or mit",
        "mit and",
        "(mit",
        "()",
        "(a or b) with c",
        "a with (b)",
        "a with b with c",
    ],
)
def test_returns_none_for_malformed_expressions(text):
    assert parse_expression(text) is None


def test_assigns_labels_and_scores(spark):
    expected = {
        "é // SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": (
            ["cc-by", "cc-by-nc", "mit"],
            0.1,
        ),
        "SPDX-License-Identifier: MIT\nAll rights reserved": (["mit", "reserved"], 1.0),
        "SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note)": (
            ["gpl"],
            pytest.approx(0.45),
        ),
        "SPDX-License-Identifier: MIT AND": (["unknown"], 0.8),
        "every file needs an SPDX license identifier": ([], 0.0),
        "the GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
        "Tous droits réservés.": (["reserved"], 1.0),
        "they submit license forms": ([], 0.0),
        None: ([], 0.0),
    }
    actual = scan_licences(
        corpus.create_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert {row.text: (row.labels, row.score) for row in actual} == expected


def test_handles_empty_input_conflicting_columns_and_custom_policy(spark):
    assert scan_licences(corpus.create_documents_df(spark, [])).collect() == []
    docs_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, [(1, "For internal use only!")])
    )
    result_df = scan_licences(
        docs_df, policy=LicencePolicy({"Internal use": "internal"}, {"internal": 0.95})
    )
    corpus.assert_conflicting_columns_preserved(
        result_df, "n_words", "notices", "tags", "labels", "score"
    )
    assert result_df.first().score == 0.95


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    texts = [
        "CC_BY cc\x00by cc cc-by",
        "cc\xa0by écc by cc bye",
        "all all rights\n\nRESERVED",
        "general public",
    ]
    doc_ids, texts = zip(
        *enumerate(
            [*texts, corpus.generate_text(1, 50_000) + " General Public License"]
        ),
        *corpus.make_edge_case_rows(),
    )
    assert_report_matches(
        spark,
        corpus.write_data_dir(tmp_path, documents={"doc_id": doc_ids, "text": texts}),
    )


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    assert_report_matches(spark, medium_dir)
