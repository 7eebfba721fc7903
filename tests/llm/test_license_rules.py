import random
import re

from rosterflow.llm import license_rules

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
       "provided that the following conditions are met:\n")
PHRASES = license_rules.BASE_PHRASES


def _base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_base_places_match_plain_python(spark):
    rng = random.Random(6)
    parts = ["MIT", "License", "mit license", "Apache-License", "apache", "CC-BY", "cc", "by", "cc by", "GNU General Public License",
             "gnu", "general public", "license", ", ", "\n", " x ", "É", "K", "_", " ", " "]
    texts = [None, "", "---", "mit license", "ccby", "xmit license", "MITİ license", "mit\nlicense cc/by,cc  by. MIT licenses"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(250)]
    texts.append("mit license " * 3000)
    rows = list(enumerate(texts)) + [(None, "cc by"), (3, "mit license")]
    df = license_rules.scan_licenses(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, label int"))
    assert not re.search("Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString())
    got = df.collect()
    assert sorted(str(tuple(r)[:6]) for r in got) == sorted(str((doc, *_base(text))) for doc, text in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_specific_rules_suppress_general_ones(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the License)": "apache,apache-2.0",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2.0",
        "This is under the GNU Lesser General Public License v2.1": "lgpl-2.1",
        "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl,gpl-3.0",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa-4.0",
        "SPDX-License-Identifier: CC-BY-4.0": "cc-by,cc-by-4.0",
        "Boost Software License - Version 1.0": "bsl-1.0",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0",
        "Expat License": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        BSD + "1. Redistributions of source code": "bsd-2-clause",
        BSD + "3. Neither the name nor others may be used to endorse or promote products derived from this software": "bsd-3-clause",
        "a driving licence and a fishing license": "",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_rules.scan_licenses(df).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert license_rules.scan_licenses(df.limit(0)).collect() == []


def test_rules():
    found = license_rules.rules()
    assert len(found) > 200
    for r in found:
        re.compile(r["pattern"])


def _wordings(pattern):
    """Every text that a pattern of groups, alternatives and optional parts matches."""
    if m := re.search(r"\(([^()]*)\)(\??)", pattern):
        parts = m[1].split("|") + [""] * bool(m[2])
    elif "|" in pattern:
        return {x for part in pattern.split("|") for x in _wordings(part)}
    elif m := re.search(r"\[(\w+)\]", pattern):
        parts = list(m[1])
    elif m := re.search(r"(.)\?", pattern):
        parts = [m[1], ""]
    else:
        return {pattern}
    return {x for part in parts for x in _wordings(pattern[:m.start()] + part + pattern[m.end():])}


def test_every_wording_passes_the_keywords():
    for r in license_rules.rules():
        pattern = r["pattern"].removeprefix("(?<![^ ])(?:").removesuffix(")(?![^ ])").replace(license_rules.GAP, "")
        for text in _wordings(pattern):
            assert re.search(r["pattern"], text), text
            assert re.search(license_rules.GATE, text) and any(k in text for k in r["keywords"]), (r["label"], text)
