"""License notices in texts, found by ordered signature rules with built-in functions only.

Rules know licenses by name, identifier, address and typical sentences of their
text. Each rule has a keyword, and its expression is tried only on paragraphs with that keyword;
line breaks and comment marks inside a paragraph count as spaces. A detection inside one of higher
priority is suppressed, so "GNU Lesser General Public License" is not reported as the GPL as
well. Four common phrases are also counted wherever their words stand next to each other,
across paragraphs too; what they find always counts.

A null or empty text has no words and no labels. Repeated rows get equal results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.personal_data import matches

#: Letters and digits of ASCII, and everything beyond it.
WORD = r"[^\x00-/:-@\[-`{-\x7F]"
GAP = r"[\x00-/:-@\[-`{-\x7F]+"
#: What separates paragraphs, and what a line break inside one consists of; comment marks count as white space.
PARAGRAPH = r"\n[\s*#/;%-]*\n"
WRAPPED = r"\r?\n[\s*#/;%-]*+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Label, priority, keyword and expressions of each license; a match inside one of higher priority does not count.
#: The keyword starts a word and is part of all that the expressions match.
FAMILIES = [
    ("agpl", 9, "affero", ["gnu affero general public licen[cs]e", "affero gpl"]),
    ("lgpl", 9, "lesser", ["gnu lesser general public licen[cs]e", "lesser gpl"]),
    ("lgpl", 9, "library", ["gnu library general public licen[cs]e"]),
    ("gfdl", 9, "documentation", ["gnu free documentation licen[cs]e"]),
    ("gpl", 5, "general public", ["gnu general public licen[cs]e", "general public licen[cs]e"]),
    ("gpl", 4, "gpl", ["gnu gpl", r"gpl[ -]?v?[123](?:\.0)?(?:[ -]or[ -]later|-only)?", "under the gpl"]),
    ("lgpl", 9, "lgpl", [r"lgpl(?:[ -]?v?[123](?:\.[01])?)?"]),
    ("agpl", 9, "agpl", [r"agpl(?:[ -]?v?[123](?:\.[01])?)?"]),
    ("apache", 5, "apache", ["apache software licen[cs]e", "apache licen[cs]e", r"apache[ -]2(?:\.0)?"]),
    ("mit", 5, "mit licen", ["mit licen[cs]e"]),
    ("mit", 5, "mit/x11", ["mit/x11 licen[cs]e"]),
    ("mit", 5, "expat", ["expat licen[cs]e"]),
    ("mit-0", 6, "mit no", ["mit no attribution"]),
    ("mit-0", 6, "mit-0", ["mit-0"]),
    ("bsd-4-clause", 7, "bsd", ["bsd[ -]4[ -]clause", "original bsd licen[cs]e"]),
    ("bsd-3-clause", 7, "bsd", ["bsd[ -]3[ -]clause", "(?:new|modified|revised) bsd licen[cs]e"]),
    ("bsd-2-clause", 7, "bsd", ["bsd[ -]2[ -]clause", "(?:simplified|freebsd) bsd licen[cs]e"]),
    ("bsd", 5, "bsd", ["bsd licen[cs]e", "bsd-style licen[cs]e"]),
    ("isc", 5, "isc licen", ["isc licen[cs]e"]),
    ("mpl", 6, "mozilla", [r"mozilla public licen[cs]e"]),
    ("epl", 6, "eclipse", [r"eclipse public licen[cs]e"]),
    ("edl", 6, "eclipse", ["eclipse distribution licen[cs]e"]),
    ("cddl", 6, "common development", ["common development and distribution licen[cs]e"]),
    ("cpl", 6, "common public", ["common public licen[cs]e"]),
    ("eupl", 6, "european", ["european union public licen[cs]e"]),
    ("artistic", 6, "artistic", ["artistic licen[cs]e", "clarified artistic licen[cs]e"]),
    ("zlib", 5, "zlib", ["zlib licen[cs]e", "zlib/libpng licen[cs]e"]),
    ("boost", 6, "boost", ["boost software licen[cs]e"]),
    ("unlicense", 6, "unlicense", ["the unlicense"]),
    ("wtfpl", 6, "wtfpl", ["wtfpl"]),
    ("python", 6, "python software", ["python software foundation licen[cs]e"]),
    ("python", 6, "psf", ["psf licen[cs]e"]),
    ("php", 6, "php licen", ["php licen[cs]e"]),
    ("ruby", 6, "ruby licen", ["ruby licen[cs]e"]),
    ("openssl", 6, "openssl", ["openssl licen[cs]e"]),
    ("postgresql", 6, "postgresql", ["postgresql licen[cs]e"]),
    ("ofl", 6, "open font", ["(?:sil )?open font licen[cs]e"]),
    ("odbl", 6, "database", ["open (?:data commons )?open database licen[cs]e", "open database licen[cs]e"]),
    ("ncsa", 6, "ncsa", ["ncsa open source licen[cs]e", "university of illinois/ncsa"]),
    ("sspl", 7, "server side", ["server side public licen[cs]e"]),
    ("busl", 7, "business source", ["business source licen[cs]e"]),
    ("elastic", 6, "elastic", ["elastic licen[cs]e"]),
    ("ms-pl", 6, "microsoft", ["microsoft public licen[cs]e"]),
    ("ms-rl", 6, "microsoft", ["microsoft reciprocal licen[cs]e"]),
    ("cc0", 8, "cc0", [r"cc0(?:[ -]1\.0)?"]),
    ("cc0", 8, "creative commons zero", ["creative commons zero"]),
    ("cc-by-nc-nd", 8, "cc", ["cc[ -]by[ -]nc[ -]nd"]),
    ("cc-by-nc-sa", 8, "cc", ["cc[ -]by[ -]nc[ -]sa"]),
    ("cc-by-nc", 7, "cc", ["cc[ -]by[ -]nc"]),
    ("cc-by-nd", 7, "cc", ["cc[ -]by[ -]nd"]),
    ("cc-by-sa", 7, "cc", ["cc[ -]by[ -]sa"]),
    ("cc-by", 5, "cc", ["cc[ -]by"]),
    ("cc-by-nc-nd", 8, "attribution", ["attribution[ -]noncommercial[ -]noderiv(?:ative)?s"]),
    ("cc-by-nc-sa", 8, "attribution", ["attribution[ -]noncommercial[ -]sharealike"]),
    ("cc-by-nc", 7, "attribution", ["attribution[ -]noncommercial"]),
    ("cc-by-sa", 7, "attribution", ["attribution[ -]sharealike"]),
    ("cc-by", 5, "attribution", ["creative commons attribution"]),
    ("public-domain", 5, "public domain", ["(?:dedicated to|released into|in) the public domain"]),
    ("proprietary", 2, "all rights reserved", ["all rights reserved"]),
    # Identifiers
    ("mpl", 6, "mpl", [r"mpl[ -]?v?[12]\.[01]"]),
    ("epl", 6, "epl", [r"epl[ -]?v?[12]\.0"]),
    ("cddl", 6, "cddl", [r"cddl[ -]?v?1\.[01]"]),
    ("eupl", 6, "eupl", [r"eupl[ -]?v?1\.[012]"]),
    ("gfdl", 9, "gfdl", [r"gfdl[ -]?v?1\.[123]"]),
    ("boost", 6, "bsl-1.0", [r"bsl-1\.0"]),
    ("busl", 7, "busl-1.1", [r"busl-1\.1"]),
    ("sspl", 7, "sspl-1.0", [r"sspl-1\.0"]),
    ("ofl", 6, "ofl-1", [r"ofl-1\.[01]"]),
    ("odbl", 6, "odbl-1.0", [r"odbl-1\.0"]),
    ("artistic", 6, "artistic-", [r"artistic-[12]\.0"]),
    ("ms-pl", 6, "ms-pl", ["ms-pl"]),
    ("ms-rl", 6, "ms-rl", ["ms-rl"]),
    # Addresses
    ("gpl", 5, "gnu.org", [r"gnu\.org/(?:licenses|copyleft)/(?:old-licenses/)?gpl"]),
    ("apache", 5, "apache.org/licenses", [r"apache\.org/licenses/license-2\.0"]),
    ("mit", 5, "opensource.org", [r"opensource\.org/licenses?/mit"]),
    ("isc", 5, "opensource.org", [r"opensource\.org/licenses?/isc"]),
    ("mpl", 6, "mozilla.org", [r"mozilla\.org/(?:en-us/)?mpl"]),
    ("boost", 6, "boost.org", [r"boost\.org/license_1_0"]),
    ("unlicense", 6, "unlicense.org", [r"unlicense\.org"]),
    ("cc0", 8, "creativecommons.org", [r"creativecommons\.org/publicdomain/zero"]),
    *[(f"cc-{kind}", 8, "creativecommons.org", [rf"creativecommons\.org/licenses/{kind}/"]) for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")],
    # Sentences of the licenses themselves
    ("mit", 5, "permission is hereby granted", ["permission is hereby granted, free of charge, to any person obtaining"]),
    ("boost", 6, "permission is hereby granted", ["permission is hereby granted, free of charge, to any person or organization"]),
    ("isc", 5, "permission to use, copy", ["permission to use, copy, modify, and(?:/or)? distribute this software"]),
    ("bsd", 5, "redistribution and use", ["redistribution and use in source and binary forms"]),
    ("bsd-3-clause", 7, "neither the name of", ["neither the name of [^.;]{1,200} nor the names of"]),
    ("bsd-4-clause", 7, "all advertising materials", ["all advertising materials mentioning features or use of this software"]),
    ("zlib", 5, "this software is provided 'as-is'", ["this software is provided 'as-is', without any express or implied"]),
    ("unlicense", 6, "this is free and unencumbered", ["this is free and unencumbered software"]),
    ("wtfpl", 6, "do what the fuck", ["do what the fuck you want to public licen[cs]e"]),
]
#: Identifiers that are words of their own elsewhere; they count only after "SPDX-License-Identifier:".
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "zlib": "zlib", "ruby": "ruby", "ncsa": "ncsa", "openssl": "openssl", "postgresql": "postgresql",
    "unlicense": "unlicense", "0bsd": "bsd", r"php-3\.01?": "php", r"(?:python|psf)-2\.0": "python", r"elastic-2\.0": "elastic", r"cpl-1\.0": "cpl",
}


def signature_rules() -> list[tuple[str, int, str, str]]:
    """``label, priority, keyword, expression`` of every rule."""
    rules = [(label, priority, keyword, name) for label, priority, keyword, names in FAMILIES for name in names]
    rules += [(label, 5, "spdx-licen", f"(?<=spdx-licen[cs]e-identifier:[^;,]{{0,100}}){name}") for name, label in IDENTIFIERS.items()]
    # An address may end in a slash or go on with a version.
    return [(label, priority, keyword, f"(?<![a-z0-9])(?:{name})" + ("" if name.endswith("/") else "(?![a-z0-9])")) for label, priority, keyword, name in rules]


def notice_pattern() -> str:
    """What every paragraph with a notice matches: one of the rules' keywords at the start of a word."""
    return f"(?i)(?<![a-z0-9])(?:{'|'.join(sorted({re.escape(rule[2]) for rule in signature_rules()}))})"


def phrase_pattern(phrase: str) -> str:
    """The words of ``phrase`` next to each other, in either case of A-Z."""
    words = ["".join(f"[{c.upper()}{c}]" for c in word) for word in phrase.split()]
    return f"(?<!{WORD}){GAP.join(words)}(?!{WORD})"


def detections(line: Column, rules: Column) -> Column:
    """Labels of the rules that match a lower-case text, except inside a match of higher priority."""
    tried = F.filter(rules, lambda rule: F.contains(line, rule["keyword"]))
    found = F.flatten(F.transform(tried, lambda rule: F.transform(matches(line, rule["expression"]), lambda x: F.struct(
        rule["label"].alias("label"), rule["priority"].alias("priority"), x["start"].alias("start"), x["end"].alias("end")))))
    kept = F.filter(found, lambda x: ~F.exists(found, lambda y: (
        (y["priority"] > x["priority"]) & (y["start"] <= x["start"]) & (x["end"] <= y["end"])
    )))
    return F.transform(kept, lambda x: x["label"])


def license_scan(docs: DataFrame) -> DataFrame:
    """Words, phrase counts and license labels of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: the places of the four phrases with the first and the last one's word
    index, their labels, all labels, and a score that is 1 if a phrase was found,
    0.9 if only a rule matched, and else 0.
    """
    text = F.coalesce("text", F.lit(""))
    any_phrase = "|".join(map(phrase_pattern, PHRASES))
    rules = F.array(*[
        F.struct(*[F.lit(value).alias(name) for name, value in zip(("label", "priority", "keyword", "expression"), rule)])
        for rule in signature_rules()
    ])
    notice = notice_pattern()
    # A notice may be wrapped, with a comment mark before each line.
    paragraphs = F.transform(F.split(text, PARAGRAPH), lambda part: F.lower(F.regexp_replace(part, WRAPPED, " ")))
    rows = docs.select(
        "doc_id", F.regexp_count(text, F.lit(WORD + "+")).cast("long").alias("n_words"),
        F.when(text.rlike("(?i)licen[cs]e|cc"), F.regexp_extract_all(text, F.lit(any_phrase), F.lit(0))).alias("found"),
        F.when(text.rlike("(?i)licen[cs]e|cc"), F.split(text, any_phrase, -1)).alias("gaps"),
        F.filter(paragraphs, lambda part: part.rlike(notice)).alias("notices"),
    )
    words = lambda column: F.regexp_count(column, F.lit(WORD + "+")).cast("long")
    hit = F.size("found") > 0
    names = {phrase.replace(" ", ""): label for phrase, label in PHRASES.items()}
    label_of = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    base = F.array_sort(F.array_distinct(F.transform("found", lambda x: F.element_at(label_of, F.lower(F.regexp_replace(x, GAP, ""))))))
    rows = rows.select(
        "doc_id", "n_words", F.when(hit, F.size("found")).otherwise(0).cast("long").alias("n_base"),
        F.when(hit, words(F.get("gaps", F.lit(0)))).alias("first_word"),
        F.when(hit, F.col("n_words") - words(F.element_at("gaps", -1)) - words(F.element_at("found", -1))).alias("last_word"),
        F.when(hit, base).otherwise(F.array().cast("array<string>")).alias("base"),
        F.coalesce(F.flatten(F.transform("notices", lambda part: detections(part, rules))), F.array().cast("array<string>")).alias("more"),
    )
    every = F.array_sort(F.array_distinct(F.concat("base", "more")))
    score = F.when(F.size("base") > 0, 1.0).when(F.size("more") > 0, 0.9).otherwise(0.0)
    return rows.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"), score.alias("score"),
    )
