"""Test license detection, similarity scores and license inheritance on a synthetic source tree."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from firmpulse.llm import queries
from firmpulse.llm.license_templates import TEMPLATES, SHORT_TEMPLATES, Template
from firmpulse.llm.licenses import scan_licenses
from firmpulse.llm.sentence_runs import SentenceSpans
from tests.llm.corpora import sort_rows, generate_random_text, with_clashing_columns

LICENSE_TEXTS = dict(SHORT_TEMPLATES)


def files(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, path string, text string")
    )


def test_detects_every_short_template_in_rewrapped_comment(spark):
    def make_source_file(text):
        header = textwrap.indent(
            f"Copyright 2020 Acme. All rights reserved.\n{textwrap.fill(text, 60)}",
            "# ",
        )
        return f"{header}\n\n{generate_random_text(random.Random(len(text)), 500)}"

    results = scan_licenses(
        files(
            spark, [(1, name, make_source_file(text)) for name, text in SHORT_TEMPLATES]
        )
    ).collect()
    assert {row.path: row.license for row in results} == {
        name: name for name in LICENSE_TEXTS
    }


def test_detects_multi_paragraph_headers_in_long_files(spark):
    rng = random.Random(14)
    rows = [(None, "LICENSE", LICENSE_TEXTS["ISC"])]
    paragraph_pattern = r"\s(?=The above|THE SOFTWARE IS|THIS SOFTWARE IS|Redistributions|Neither|This program is d|You should)"
    for name in (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
    ):
        header = "\n\n".join(
            textwrap.fill(paragraph, 72)
            for paragraph in re.split(paragraph_pattern, LICENSE_TEXTS[name])
        )
        for prefix, header_index in [("", 0), (" * ", 0), ("# ", 90)]:
            lines = [generate_random_text(rng, 10) for _ in range(200)]
            lines.insert(header_index, textwrap.indent(header, prefix, lambda _: True))
            rows.append((1, name, "\n".join(lines)))
    results = scan_licenses(files(spark, rows)).filter("doc_id = 1").collect()
    assert len(results) == 18
    assert [row[2:5] for row in results] == [
        (row.path, pytest.approx(1, abs=1e-5), False) for row in results
    ]


def test_distinguishes_full_license_texts_from_licenses_they_reference(spark):
    package_dir = Path(queries.__file__).parent
    full_texts = {
        file.stem: file.read_text()
        for file in (package_dir / "license_texts").iterdir()
    }
    assert {
        "Apache-2.0",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "MPL-1.1",
        "MPL-2.0",
    } <= set(full_texts)
    cases = [
        *full_texts.items(),
        ("GPL-3.0", full_texts["GPL-3.0"].partition("How to Apply These Terms")[0]),
        ("LGPL-3.0", full_texts["LGPL-3.0"] + full_texts["GPL-3.0"]),
        (
            "AGPL-3.0",
            max((text for name, text in TEMPLATES if name == "AGPL-3.0"), key=len),
        ),
        (
            "Apache-2.0",
            f"{full_texts['Apache-2.0']}\n{generate_random_text(random.Random(16), 3000)}\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
        ),
    ]
    rows = [
        (None, f"src/{file.name}", file.read_text(encoding="utf-8"))
        for file in package_dir.parent.rglob("*.py")
    ]
    for doc_id, (_, text) in enumerate(cases):
        rows += [
            (doc_id, f"{doc_id}/COPYING", text),
            (doc_id, f"{doc_id}/lib/a.c", "code"),
        ]
    result_df = (
        scan_licenses(files(spark, rows))
        .dropna(subset="doc_id")
        .select("doc_id", "license", "inherited")
    )
    expected = [
        (doc_id, name, inherited)
        for doc_id, (name, _) in enumerate(cases)
        for inherited in (False, True)
    ]
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_most_similar_span_matches_brute_force():
    rng = np.random.default_rng(15)

    def compute_tf_idf(terms, idf):
        counts = np.bincount(terms, minlength=len(idf))
        weights = (1 + np.log(counts.clip(1))) * (counts > 0) * idf
        return weights / np.linalg.norm(weights)

    for threshold in (0.3, 0.5, 0.7, 0.8) * 25:
        terms, idf = rng.zipf(1.3, 120) % 50, rng.uniform(1, 8, 50)
        is_sentence_start, query_vector = np.append(
            True, rng.random(119) < 0.3
        ), compute_tf_idf(rng.zipf(1.3, 8) % 50, idf)
        candidate_spans = combinations([*np.flatnonzero(is_sentence_start), 120], 2)
        best_score = max(
            compute_tf_idf(terms[start:end], idf) @ query_vector
            for start, end in candidate_spans
            if end - start <= 40
        )
        sentence_spans = SentenceSpans(terms, is_sentence_start, idf, 40)
        span = sentence_spans.most_similar(
            query_vector[sentence_spans.terms], threshold
        )
        assert (span and compute_tf_idf(terms[span], idf) @ query_vector) == (
            pytest.approx(best_score) if best_score >= threshold else None
        )


def test_file_without_own_license_inherits_nearest_license_file(spark, as_if_large):
    source_tree = {
        "r/LICENSE": (LICENSE_TEXTS["MIT"], "MIT", False, "r/LICENSE"),
        "r/LICENSE.txt": (LICENSE_TEXTS["ISC"], "ISC", False, "r/LICENSE.txt"),
        "r/a.py": ("code", "MIT", True, "r/LICENSE"),
        "./r//src/deep/b.py": (None, "MIT", True, "r/LICENSE"),
        "r/src/license.py": ("", "MIT", True, "r/LICENSE"),
        "r/src/c.py": (
            f"{'code ' * 300_000}\n// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            False,
            "r/src/c.py",
        ),
        "r/lib/COPYING": (LICENSE_TEXTS["GPL-2.0"], "GPL-2.0", False, "r/lib/COPYING"),
        "r/lib/x/d.c": ("code", "GPL-2.0", True, "r/lib/COPYING"),
        "r/library/e.c": ("code", "MIT", True, "r/LICENSE"),
        "r/odd/Licence.md": ("Ask us first.", "NOASSERTION", False, "r/odd/Licence.md"),
        "r/odd/f.c": ("code", "NOASSERTION", True, "r/odd/Licence.md"),
        "other/g.c": (
            "We talked about the MIT campus, and about who has a license to drive.",
            None,
            None,
            None,
        ),
        None: ("code", None, None, None),
    }
    rows = [(None, path, text) for path, (text, *_) in source_tree.items()] * 2
    result_df = scan_licenses(files(spark, rows)).select(
        "path", "license", "inherited", "license_path"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [(path, *expected) for path, (_, *expected) in source_tree.items()] * 2
    )


def test_scores_match_tf_idf_cosine_similarity(spark):
    rng = random.Random(10)
    texts = [generate_random_text(rng, 12, 40) for _ in range(60)]
    templates = [Template(f"L{i}", generate_random_text(rng, 15, 45)) for i in range(6)]
    doc_frequency = Counter(word for text in texts for word in set(text.split()))

    def compute_tf_idf(text):
        counts = Counter(text.split())
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(61 / (1 + doc_frequency[word])))
            for word, n in counts.items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
            }
        )

    for row in scan_licenses(
        files(spark, [(i, "f", text) for i, text in enumerate(texts)]), templates, 0.3
    ).collect():
        doc_vector = compute_tf_idf(texts[row.doc_id])
        cosine, name = max(
            (
                sum(w * compute_tf_idf(text)[word] for word, w in doc_vector.items()),
                name,
            )
            for name, text in templates
        )
        assert row[2:4] == (
            (name, pytest.approx(cosine, abs=1e-5)) if cosine >= 0.3 else (None, None)
        )


def test_handles_empty_input_and_no_templates(spark):
    assert scan_licenses(files(spark, [])).count() == 0
    assert (
        scan_licenses(files(spark, [(1, "a", LICENSE_TEXTS["MIT"])]), [])
        .first()
        .license
        is None
    )


def test_detects_sample_corpus_notices_without_false_positives(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents").withColumnRenamed(
        "source", "path"
    )
    results = (
        scan_licenses(docs_df)
        .join(docs_df, "doc_id")
        .select("text", "license")
        .collect()
    )
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    for notice, name in notices.items():
        assert {row.license for row in results if row.text.endswith(f"\n{notice}")} == {
            name
        }
    assert all(
        re.search("(?i)licensed?|reserved", row.text) for row in results if row.license
    )
