"""Licence scan by ordered signature rules, in DataFrame functions only.

Texts are read as lower-case words with one space between them. Each rule is a pattern over words with
keywords, one of which must be present before the pattern is tried, a priority and a confidence. A detection
that lies inside one of higher priority is dropped: the name in "Apache License, Version 2.0" says
nothing that the whole doesn't say better. The four base phrases are counted at every place and
their labels always stay.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What a word is made of, after A-Z were lower-cased: digits, letters and everything beyond ASCII.
WORD_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Every rule's text has one of these, whatever stands between the words.
GATE = (rf"(?i)licen[cs]e|cc{WORD_GAP}by|creative{WORD_GAP}commons|public{WORD_GAP}domain|cc0|"
        rf"hereby|gpl|software|redistribution|this{WORD_GAP}notice|copies{WORD_GAP}of{WORD_GAP}vim|you{WORD_GAP}want{WORD_GAP}to|some{WORD_GAP}semblance|"
        rf"psf|multiauthor|available{WORD_GAP}to{WORD_GAP}third{WORD_GAP}parties")

BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Identifier, keywords (every wording has one of them), title and, if there is a usual one, a sentence of the text or notice.
LICENSES = [
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause) license", "license 0bsd"),
    ("aal", "attribution", "attribution assurance license", ""),
    ("afl-2.1", "academic", "academic free license (version |v )?2 1", ""),
    ("afl-3.0", "academic", "academic free license (version |v )?3 0", ""),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( version| v)? ?3", "under the terms of the gnu affero general public license"),
    ("apache-1.1", "apache", "apache (software )?license (version |v )?1 1", ""),
    ("apache-2.0", "apache", "apache (software )?license (version |v )?2( 0)?", "apache org licenses license 2 0"),
    ("apsl-2.0", "apple", "apple public source license( version)? 2 0", ""),
    ("artistic-1.0", "artistic", "artistic license 1 0", ""),
    ("artistic-2.0", "artistic", "artistic license (version )?2 0", ""),
    ("beerware", "beer", "beer ?ware license", "license you can buy me a beer"),
    ("bsd-2-clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd license|bsd 2 clause( simplified)? license", ""),
    ("bsd-3-clause", "bsd", "(new|revised|modified|3 clause|three clause) bsd license|bsd 3 clause( new)? license", ""),
    ("bsd-4-clause", "bsd", "(original|4 clause|four clause) bsd license|bsd 4 clause license", ""),
    ("bsl-1.0", "boost", "boost software license( version)? 1 0", "boost org license 1 0"),
    ("busl-1.1", "business", "business source license( version)? 1 1", ""),
    ("cc-by-2.0", "by attribution", "(cc by|creative commons attribution) 2 0", "creativecommons org licenses by 2 0"),
    ("cc-by-2.5", "by attribution", "(cc by|creative commons attribution) 2 5", "creativecommons org licenses by 2 5"),
    ("cc-by-3.0", "by attribution", "(cc by|creative commons attribution) 3 0", "creativecommons org licenses by 3 0"),
    ("cc-by-4.0", "by attribution", "(cc by|creative commons attribution) 4 0", "creativecommons org licenses by 4 0"),
    ("cc-by-nc-3.0", "nc", "cc by nc 3 0", "creativecommons org licenses by nc 3 0"),
    ("cc-by-nc-4.0", "nc", "cc by nc 4 0", "creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-nd-4.0", "nd", "cc by nc nd 4 0", "creativecommons org licenses by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "sa", "cc by nc sa 4 0", "creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nd-4.0", "nd", "cc by nd 4 0", "creativecommons org licenses by nd 4 0"),
    ("cc-by-sa-3.0", "sa", "cc by sa 3 0", "creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-4.0", "sa", "cc by sa 4 0", "creativecommons org licenses by sa 4 0"),
    ("cc0-1.0", "cc0 dedication", "cc0( 1 0)?( universal)?", "creative commons public domain dedication"),
    ("cddl-1.0", "development", "common development and distribution license( version)? 1 0", ""),
    ("cddl-1.1", "development", "common development and distribution license( version)? 1 1", ""),
    ("cecill-2.1", "cecill", "cecill free software license( agreement)?( version)? 2 1", ""),
    ("cpal-1.0", "attribution", "common public attribution license( version)? 1 0", ""),
    ("cpl-1.0", "common", "common public license( version)? 1 0", ""),
    ("ecl-2.0", "educational", "educational community license( version)? 2 0", ""),
    ("efl-2.0", "eiffel", "eiffel forum license( version)? 2", ""),
    ("epl-1.0", "eclipse", "eclipse public license( version| v)? 1 0", "eclipse org legal epl v10 license"),
    ("epl-2.0", "eclipse", "eclipse public license( version| v)? 2 0", "eclipse org legal epl 2 0 license"),
    ("eupl-1.2", "european", "european union public licen[cs]e( version| v)? 1 2", ""),
    ("gfdl-1.3", "documentation", "gnu free documentation license( version)? 1 3", "under the terms of the gnu free documentation license"),
    ("gpl-1.0", "general", "gnu general public license( version| v)? ?1", ""),
    ("gpl-2.0", "general", "gnu general public license( version| v)? ?2", "gnu general public license as published by the free software foundation( either)? version 2"),
    ("gpl-3.0", "general", "gnu general public license( version| v)? ?3", "gnu general public license as published by the free software foundation( either)? version 3"),
    ("hpnd", "historical", "historical permission notice license", ""),
    ("ipl-1.0", "ibm", "ibm public license( version)? 1 0", ""),
    ("isc", "isc", "isc license", "under the isc license"),
    ("jpeg-ijg", "jpeg", "independent jpeg group license", ""),
    ("lgpl-2.0", "library", "gnu library general public license( version| v)? ?2", ""),
    ("lgpl-2.1", "lesser", "gnu lesser general public license( version| v)? ?2 1", ""),
    ("lgpl-3.0", "lesser", "gnu lesser general public license( version| v)? ?3", ""),
    ("lppl-1.3c", "latex", "latex project public license( version)? 1 3c?", ""),
    ("miros", "miros", "miros licence", ""),
    ("mit", "mit expat", "mit x11 license|expat license|mit expat license", "(under|under the terms of) the mit license"),
    ("mpl-1.1", "mozilla", "mozilla public license( version| v)? 1 1", ""),
    ("mpl-2.0", "mozilla", "mozilla public license( version| v)? 2 0", "mozilla public license v 2 0 if a copy of the mpl was not distributed"),
    ("ms-pl", "microsoft", "microsoft public license", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal license", ""),
    ("mulan-2.0", "mulan", "mulan permissive software license( version| v)? ?2", ""),
    ("nasa-1.3", "nasa", "nasa open source agreement license 1 3", ""),
    ("ncsa", "illinois", "university of illinois( ncsa)? open source license", ""),
    ("odbl-1.0", "database", "open (data commons open )?database license( v| version)?( 1 0)?", ""),
    ("ofl-1.1", "font ofl", "sil open font license( version)? 1 1", "scripts sil org ofl license"),
    ("openssl", "openssl", "openssl license", ""),
    ("osl-3.0", "open", "open software license( version| v)? 3 0", ""),
    ("php-3.01", "php", "php license( version)? 3 01", ""),
    ("postgresql", "postgresql", "postgresql license", ""),
    ("psf-2.0", "python psf", "(python software foundation|psf) license( version)?( 2)?", ""),
    ("public-domain", "domain", "(released into|dedicated to|in) the public domain", ""),
    ("qpl-1.0", "public", "q public license( version)? 1 0", ""),
    ("ruby", "ruby", "ruby license", ""),
    ("sleepycat", "sleepycat", "sleepycat license", ""),
    ("sspl-1.0", "server", "server side public license( version)? ?1?", ""),
    ("unlicense", "unlicense", "the unlicense", "unlicense org"),
    ("upl-1.0", "universal", "universal permissive license( version| v)? 1 0", ""),
    ("vim", "vim", "vim license", ""),
    ("w3c", "w3c", "w3c software (notice and )?license", ""),
    ("wtfpl", "want", "do what the fuck you want to public license", ""),
    ("x11", "x11", "x11 license", ""),
    ("zlib", "zlib", "zlib( libpng)? license", ""),
    ("zpl-2.1", "zope", "zope public license( version)? 2 1", ""),
]

#: Anything between two sentences of one text.
GAP = ".{0,1500}?"
GRANT = "permission is hereby granted free of charge to any person obtaining a copy"
TERMS = "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
FEE = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
CC_TERMS = "agree to be bound by the terms and conditions of this creative commons"

#: Identifier, priority, keywords and a characteristic sentence of the licence's own text or its usual notice. Where
#: one text begins like another, the longer match has the higher priority.
SENTENCES = [
    ("0bsd", 3, "fee", f"{FEE} the software is provided as is"),
    ("afl-3.0", 2, "academic", "licensed under the academic free license version 3 0"),
    ("agpl-3.0", 2, "affero", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", 2, "affero", "gnu affero general public license as published by the free software foundation( either)? version 3"),
    ("apache-1.1", 2, "apache", "products derived from this software may not be called apache nor may apache appear in their name"),
    ("apache-2.0", 2, "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("artistic-1.0", 2, "artistic", "such that the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", 2, "package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("beerware", 2, "notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("bitstream-vera", 2, "typefaces", "no copy of one or more of the font software typefaces may be sold by itself"),
    ("bsd-2-clause", 1, "redistribution", TERMS),
    ("bsd-3-clause", 2, "redistribution", f"{TERMS}{GAP} may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", 3, "redistribution", f"{TERMS}{GAP} all advertising materials mentioning features or use of this software{GAP} may be used to endorse or promote products derived from this software"),
    ("bsl-1.0", 2, "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("busl-1.1", 2, "production", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("cc-by-3.0", 2, "attribution", "creative commons attribution 3 0 unported"),
    ("cc-by-4.0", 2, "attribution", f"{CC_TERMS} attribution 4 0 international public license"),
    ("cc-by-nc-3.0", 2, "attribution", "creative commons attribution non ?commercial 3 0"),
    ("cc-by-nc-4.0", 2, "attribution", "creative commons attribution non ?commercial 4 0"),
    ("cc-by-nc-4.0", 2, "attribution", f"{CC_TERMS} attribution noncommercial 4 0 international public license"),
    ("cc-by-nc-nd-4.0", 2, "attribution", "creative commons attribution non ?commercial no ?deriv(ative)?s 4 0"),
    ("cc-by-nc-nd-4.0", 2, "attribution", f"{CC_TERMS} attribution noncommercial noderivatives 4 0 international public license"),
    ("cc-by-nc-sa-4.0", 2, "attribution", "creative commons attribution non ?commercial share ?alike 4 0"),
    ("cc-by-nc-sa-4.0", 2, "attribution", f"{CC_TERMS} attribution noncommercial sharealike 4 0 international public license"),
    ("cc-by-nd-4.0", 2, "attribution", "creative commons attribution no ?deriv(ative)?s 4 0"),
    ("cc-by-nd-4.0", 2, "attribution", f"{CC_TERMS} attribution noderivatives 4 0 international public license"),
    ("cc-by-sa-3.0", 2, "attribution", "creative commons attribution share ?alike( license)? 3 0"),
    ("cc-by-sa-4.0", 2, "attribution", "creative commons attribution share ?alike( license)? 4 0"),
    ("cc-by-sa-4.0", 2, "attribution", f"{CC_TERMS} attribution sharealike 4 0 international public license"),
    ("cc0-1.0", 2, "dedicated", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc0-1.0", 2, "affirmer", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cddl-1.0", 2, "development", "subject to the terms of the common development and distribution license"),
    ("cecill-2.1", 2, "cecill", "this software is governed by the cecill license under french law"),
    ("cpl-1.0", 2, "accompanying", "the accompanying program is provided under the terms of this common public license"),
    ("epl-1.0", 2, "eclipse", "made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", 2, "eclipse", "made available under the terms of the eclipse public license( v)? 2 0"),
    ("eupl-1.2", 2, "eupl", "licensed under the eupl( version| v)? 1 2"),
    ("gfdl-1.3", 2, "multiauthor", "massive multiauthor collaboration site or mmc site means any world wide web server"),
    ("gpl-1.0", 2, "mercy", "the license agreements of most software companies try to keep users at the mercy of those companies"),
    ("gpl-2.0", 2, "general", "this general public license applies to most of the free software foundation s software"),
    ("gpl-3.0", 2, "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("hpnd", 2, "fee", "permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ipl-1.0", 2, "accompanying", "the accompanying program is provided under the terms of this ibm public license"),
    ("isc", 3, "fee", f"{FEE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("jpeg-ijg", 2, "jpeg", "this software is based in part on the work of the independent jpeg group"),
    ("json", 2, "evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", 2, "library", "this is the first released version of the library gpl"),
    ("lgpl-2.0", 2, "library", "gnu library general public license as published by the free software foundation( either)? version 2"),
    ("lgpl-2.1", 2, "lesser", "this is the first released version of the lesser gpl"),
    ("lgpl-2.1", 2, "lesser", "gnu lesser general public license as published by the free software foundation( either)? version 2 1"),
    ("lgpl-3.0", 2, "lesser", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("lgpl-3.0", 2, "lesser", "gnu lesser general public license as published by the free software foundation( either)? version 3"),
    ("lppl-1.3c", 2, "latex", "distributed and or modified under the conditions of the latex project public license"),
    ("mit", 1, "hereby", f"{GRANT}( of this software)?"),
    ("mpl-1.1", 2, "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", 2, "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("ms-rl", 2, "reciprocal", "reciprocal grants for any file you distribute that contains code from the software"),
    ("ncsa", 3, "hereby", f"{GRANT}{GAP} to deal with the software without restriction"),
    ("odbl-1.0", 2, "database", "is made available under the open database license"),
    ("ofl-1.1", 3, "hereby", f"{GRANT} of the font software"),
    ("ofl-1.1", 2, "font", "neither the font software nor any of its individual components in original or modified versions may be sold by itself"),
    ("openssl", 2, "openssl", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3.01", 2, "php", "this product includes php software freely available from"),
    ("postgresql", 2, "fee", "for any purpose without fee and without a written agreement is hereby granted"),
    ("psf-2.0", 2, "psf", "psf is making python available to licensee on an as is basis"),
    ("sleepycat", 2, "redistributions", "redistributions in any form must be accompanied by information on how to obtain complete source code for the db software"),
    ("sspl-1.0", 2, "service", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("unicode", 3, "hereby", f"{GRANT} of the unicode data files"),
    ("unlicense", 2, "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("unlicense", 2, "anyone", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("upl-1.0", 2, "condition", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy of this software"),
    ("vim", 2, "vim", "there are no restrictions on distributing unmodified copies of vim"),
    ("w3c", 2, "royalty", "for any purpose and without fee or royalty is hereby granted"),
    ("wtfpl", 2, "want", "you just do what the fuck you want to"),
    ("x11", 2, "consortium", "except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("zlib", 2, "misrepresented", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", 2, "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]


def rules() -> list[dict]:
    """All rules: the sentences, and for each licence its declared identifier, its notice, its title and a bare grant that names it."""
    out = [{"label": label, "keywords": phrase.split()[:1], "pattern": phrase, "priority": 0, "confidence": 0.6, "base": True}
           for phrase, label in BASE_PHRASES.items()]
    for name, keyword, title, text in LICENSES:
        spoken = " ".join(name.replace("-", " ").replace(".", " ").split())
        forms = [(3, 1.0, "spdx", f"spdx license identifier {spoken}( only| or later)?"), (2, 0.95, keyword, text),
                 (1, 0.9, keyword, title), (1, 0.8, "license", f"(license|licensed under|license type) (the )?{spoken}")]
        out += [{"label": name, "keywords": word.split(), "pattern": pattern, "priority": priority, "confidence": sure, "base": False}
                for priority, sure, word, pattern in forms if pattern]
    out += [{"label": name, "keywords": words.split(), "pattern": pattern, "priority": priority, "confidence": 0.95, "base": False}
            for name, priority, words, pattern in SENTENCES]
    return [r | {"pattern": f"(?<![^ ])(?:{r['pattern']})(?![^ ])"} for r in out]


def _places(words: Column, rule: Column) -> Column:
    """The (start, end) of every match of a rule, from what is matched and what is left between."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    between = F.split(words, rule["pattern"], -1)
    state = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("all"))

    def step(a, x):
        start = a["at"] + F.length(x["left"])
        end = start + F.length(x["match"])
        return F.struct(end.alias("at"), F.concat(a["all"], F.array(F.struct(start.alias("start"), end.alias("end")))).alias("all"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("left"), b.alias("match")))
    return F.aggregate(pairs, state, step, lambda a: a["all"])


def _not_inside(found: str) -> Column:
    """Drop detections inside one of higher priority. In order of start, with the longest first, all that could
    hold a detection came before it, so the furthest end for each priority is enough to know."""
    order = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("end"), (-d["priority"]).alias("priority"),
        d["label"].alias("label"), d["confidence"].alias("confidence"))))
    start = F.struct(*[F.lit(0).alias(f"p{i}") for i in (1, 2, 3)],
                     F.expr("cast(array() as array<struct<label:string,confidence:double>>)").alias("kept"))

    def step(a, d):
        end, priority = -d["end"], -d["priority"]
        inside = ((priority < 3) & (a["p3"] >= end)) | ((priority < 2) & (a["p2"] >= end)) | ((priority < 1) & (a["p1"] >= end))
        ends = [F.when(priority == i, F.greatest(a[f"p{i}"], end)).otherwise(a[f"p{i}"]).alias(f"p{i}") for i in (1, 2, 3)]
        own = F.array(F.struct(d["label"].alias("label"), d["confidence"].alias("confidence")))
        return F.struct(*ends, F.when(inside | F.array_contains(a["kept"], own[0]), a["kept"])
                        .otherwise(F.concat(a["kept"], own)).alias("kept"))

    return F.aggregate(order, start, step, lambda a: a["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions in every document of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word (their smallest and
    largest start, null if there are none), base_labels, labels (both distinct, sorted and joined by
    commas) and score (confidence of the surest detection, 0 without one). Null texts are empty;
    repeated rows and null ids are kept.
    """
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<label:string,keywords:array<string>,pattern:string,"
                        "priority:int,confidence:double,base:boolean>>")
    text = F.coalesce("text", F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
                       F.when(text.rlike(GATE), F.trim(F.regexp_replace(F.translate(text, upper, upper.lower()), WORD_GAP, " ")))
                       .otherwise("").alias("_words"))
    rows = rows.withColumn("_rules", F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("_words"), k))))
    rows = rows.withColumn("_found", F.flatten(F.transform("_rules", lambda r: F.transform(
        _places(F.col("_words"), r), lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), r["priority"].alias("priority"), r["label"].alias("label"),
            r["confidence"].alias("confidence"), r["base"].alias("base"))))))
    rows = rows.withColumn("_base", F.filter("_found", lambda d: d["base"])).withColumn("_kept", _not_inside("_found"))
    starts = F.transform("_base", lambda d: d["start"])
    word_at = lambda place: F.regexp_count(F.substring("_words", F.lit(1), place), F.lit(" ")).cast("long")
    names = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform("_base", lambda d: d["label"])
    return rows.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"), word_at(F.array_min(starts)).alias("first_word"),
        word_at(F.array_max(starts)).alias("last_word"), names(base).alias("base_labels"),
        names(F.concat(base, F.transform("_kept", lambda d: d["label"]))).alias("labels"),
        F.coalesce(F.array_max(F.transform("_kept", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions in all ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
