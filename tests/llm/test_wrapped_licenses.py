"""License notices that run over several lines, and base places against a plain search. The texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from fareline.llm import licenses

NOTICES = [
    ("under the GNU Lesser\nGeneral Public License, version 3", "lgpl"),
    (" * terms of the Mozilla Public\n * License", "mpl"),
    ("# Permission is hereby\n# granted, free of charge, to any\n# person obtaining a copy", "mit"),
    ("// Redistribution and use in source\r\n// and binary forms", "bsd"),
    ("Apache\n\nLicense", ""),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [(k, text) for k, (text, _) in enumerate(NOTICES)]
    return {row.doc_id: row.labels for row in licenses.license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}


@pytest.mark.parametrize("k", range(len(NOTICES) - 1))
def test_wrapped_notice_has_its_own_label_only(found, k):
    assert [label.split("-")[0] for label in found[k].split(",")] == [NOTICES[k][1]]


def test_base_places_equal_a_word_by_word_search(spark):
    rng = random.Random(2)
    pool = "gnu GNU general public license License apache cc by mit MIT x ünter".split()
    texts = ["".join(rng.choice(pool) + rng.choice([" ", " ", "\n", "-", ", "]) for _ in range(rng.randint(0, 60))) for _ in range(80)] + [None, ""]
    rows = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for row in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = sorted((k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        wanted = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None, ",".join(sorted({label for _, label in places})))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == wanted
