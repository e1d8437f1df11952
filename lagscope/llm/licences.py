"""Licence recognition from sentences, without comparing whole licence texts.

Licence notices are made of well-known sentences.  A text is cut into
sentences, each is normalised and looked up among the known ones, and the
identifiers found, in order, are matched against the rules: a rule names a
licence by the sentences that must follow each other, other text in between
being ignored (D. German, Y. Manabe and K. Inoue, 2010).  A more specific rule
uses up its sentences before a less specific one sees them.

Notices are often wrapped, so a sentence may run over line breaks, colons and
semicolons.  Short statements often have no full stop, so a known sentence may
also begin or end there.

Everything happens within a row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifiers of sentences, and the patterns of their normalised texts: lower case, words separated by single spaces, which also stand for line breaks, colons and semicolons.
SENTENCES = {
    "apache-2-under": r"(.* )?licensed under the apache license( version)? 2( 0)?( the license)?",
    "apache-2-comply": r"you may not use this file except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at.*",
    "apache-2-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis.*",
    "mit-under": r"(.* )?(released|licensed|distributed|available) under the( terms of the)? mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software.*",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"(the|this) software is provided (by .* )?as is.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met.*",
    "bsd-source": r"(1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"(2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-advertise": r"(\d )?all advertising materials mentioning features or use of this software must display.*",
    "bsd-endorse": r"(\d )?neither the name of .* may be used to endorse or promote products.*",
    "gpl-3-under": r"(.* )?licensed under the gnu general public license( version)? 3( 0)?( or later| or any later version)?",
    "gpl-2-under": r"(.* )?licensed under the gnu general public license( version)? 2( 0)?( or later| or any later version)?",
    "agpl-3-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license.*",
    "gpl-3-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (either )?version 3.*",
    "gpl-2-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation (either )?version 2.*",
    "lgpl-3-free": r"this (library|program) is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (either )?version 3.*",
    "lgpl-2-1-free": r"this (library|program) is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation (either )?version 2 1.*",
    "gpl-free": r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license.*",
    "lgpl-under": r"(.* )?under the( terms of the)? gnu (lesser|library) general public license.*",
    "mpl-2": r"this source code form is subject to the terms of the mozilla public license v( )?2 0",
    "isc-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted",
    "postgresql-grant": r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted.*",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely.*",
    "bsl-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license.*",
    "bsl-under": r"(.* )?(distributed|licensed|released) under the boost software license.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "epl-2-under": r"(.* )?under the( terms of the)? eclipse public license (v ?|version )?2( 0)?( .*)?",
    "epl-1-under": r"(.* )?under the( terms of the)? eclipse public license (v ?|version )?1( 0)?( .*)?",
    "ofl-1-1": r"this font software is licensed under the sil open font license version 1 1.*",
    "cddl": r"the contents of this file are subject to the terms of the common development and distribution license.*",
    "wtfpl": r"(.* )?do what the fuck you want to public license.*",
    "cc-by-nc-sa": r"(.* )?licensed under( a| the)? (cc by nc sa|creative commons attribution non ?commercial share ?alike)( \d \d)?.*",
    "cc-by-nc-nd": r"(.* )?licensed under( a| the)? (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( \d \d)?.*",
    "cc-by-nd": r"(.* )?licensed under( a| the)? (cc by nd|creative commons attribution no ?deriv(ative)?s)( \d \d)?.*",
    "cc-by-nc": r"(.* )?licensed under( a| the)? (cc by nc|creative commons attribution non ?commercial)( \d \d)?.*",
    "cc-by-sa": r"(.* )?licensed under( a| the)? (cc by sa|creative commons attribution share ?alike)( \d \d)?.*",
    "cc-by": r"(.* )?licensed under( a| the)? (cc by|creative commons attribution)( \d \d)?( international)?( license)?",
    "cc0": r"(.* )?(cc0 1 0|dedicated to the public domain).*",
    "spdx": r"spdx license identifier .*",
    "reserved": r"(.* )?all rights reserved",
    "copyright": r"(.* )?copyright (c |©)?.*\d{4}.*",
}

#: Licences and the sentences that state them, in order; more specific rules come first.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-under", "apache-2-comply", "apache-2-copy", "apache-2-as-is")),
    ("Apache-2.0", ("apache-2-under",)),
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-under",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("PostgreSQL", ("postgresql-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("bsl-grant",)),
    ("BSL-1.0", ("bsl-under",)),
    ("Unlicense", ("unlicense",)),
    ("EPL-2.0", ("epl-2-under",)),
    ("EPL-1.0", ("epl-1-under",)),
    ("OFL-1.1", ("ofl-1-1",)),
    ("CDDL", ("cddl",)),
    ("WTFPL", ("wtfpl",)),
    ("AGPL-3.0", ("agpl-3-free",)),
    ("LGPL-3.0", ("lgpl-3-free",)),
    ("LGPL-2.1", ("lgpl-2-1-free",)),
    ("GPL-3.0", ("gpl-3-free",)),
    ("GPL-2.0", ("gpl-2-free",)),
    ("LGPL", ("lgpl-under",)),
    ("GPL-3.0", ("gpl-3-under",)),
    ("GPL-2.0", ("gpl-2-under",)),
    ("GPL", ("gpl-free",)),
    ("MPL-2.0", ("mpl-2",)),
    ("CC-BY-NC-SA", ("cc-by-nc-sa",)),
    ("CC-BY-NC-ND", ("cc-by-nc-nd",)),
    ("CC-BY-ND", ("cc-by-nd",)),
    ("CC-BY-NC", ("cc-by-nc",)),
    ("CC-BY-SA", ("cc-by-sa",)),
    ("CC-BY", ("cc-by",)),
    ("CC0-1.0", ("cc0",)),
)
#: What "all rights reserved" means where no licence is stated.
RESERVED = "Proprietary"

#: A licence tag and the expression behind it, and what in one is no licence: exceptions and brackets.
SPDX_TAG = r"(?i:spdx-license-identifier):[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)"
NO_LICENCE = r"[ \t]+WITH[ \t]+[\w.+-]+|[()]"
#: Versions and choices that the names in RULES leave out.
FINER = r"(?:-only|-or-later|\+)$|(?<=^CC-BY.{0,6})-\d\.\d$"

#: Every known sentence holds one of these, so texts and sentences without them need no further look.
HINTS = r"(?i)licen[sc]e|copyright|permission|redistribut|notice|software|rights[^\p{L}]+reserved|public[^\p{L}]+domain|cc0|except in compliance|neither the name"


#: Words that begin a known sentence when they follow a line break, colon or semicolon.
OPENERS = (
    r"(?i:this (?:library|work) is|this is free and|this font software is|this program and the acc|permission to use,|permission is granted to|the contents of this file are|all advertising"
    r"|do what the fuck|distributed under the boost|copyright \(c\)|copyright ©|copyright \d|©|all rights reserved|spdx-license|(?:licensed|released) under|permission is hereby"
    r"|the above copyright notice and|(?:the|this) software is provided|redistributions? (?:of|in|and) |neither the name"
    r"|this program is free|this source code form|you may not use this file|you may obtain a copy|unless required by applicable)"
)
#: Between sentences: blank lines, also in comments; white space after a full stop or the like, but not within "v. 2.0"; what precedes an opener.
ENDS = rf"[\r\n][ \t*#/]*\r?\n\s*|(?<=[.!?])(?<!\bv\.(?=\s{{1,99}}\d))\s+|[\r\n;:][^\p{{L}}©]{{0,99}}(?={OPENERS})"


def _spaced(pattern: str) -> str:
    return pattern.replace(" ", "[ |]")


def _whole(pattern: str) -> str:
    """Matches a sentence that has the known one from a start or break to a break or the end."""
    before = "" if pattern.startswith("(.* )?") else r"(?:.*\|)?"
    return rf"^{before}(?:{_spaced(pattern)})(?:\|.*)?$"


def _identify(sentence: Column) -> Column:
    """The first identifier whose pattern the normalised sentence matches; 'unknown' if it only looks like a licence."""
    out = F.when(sentence.rlike(_spaced(r"\blicen[sc]ed? under\b|\bpermission is\b|\bredistribut")), "unknown")
    for name, pattern in reversed(SENTENCES.items()):
        out = F.when(sentence.rlike(_whole(pattern)), name).otherwise(out)
    return out


def recognise(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licences, sentence_ids, unknown.

    ``licences`` has first the licences named by SPDX tags, then those
    recognised by their sentences, in the order of ``RULES``.  Rights are only
    'Proprietary' if all are reserved and no licence is found.  ``sentence_ids`` has
    the known sentences in the order of the text, and
    ``unknown`` counts sentences that speak of a licence but are not known.
    Null and empty texts have none.  Every row is judged by itself, so
    repeated rows have repeated results.
    """
    def normalised(sentence: Column) -> Column:
        words = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}©\r\n;:]+", " ")
        return F.trim(F.regexp_replace(F.regexp_replace(words, r" ?[\r\n;:][\r\n;: ]*", "|"), r"^\|+|\|+$", ""))

    plain = F.transform(F.filter(F.split("text", ENDS), lambda s: s.rlike(HINTS)), normalised)
    known = F.when(F.col("text").rlike(HINTS), F.filter(F.transform(plain, _identify), lambda i: i.isNotNull()))
    tags = F.transform(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1)), lambda tag: F.split(F.regexp_replace(tag, NO_LICENCE, ""), r"[ \t]+(?:AND|OR)[ \t]+"))
    tagged = F.transform(F.flatten(tags), lambda name: F.regexp_replace(name, FINER, ""))
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", F.coalesce(known, none).alias("ids"), F.coalesce(F.when(F.col("text").rlike(SPDX_TAG), tagged), none).alias("tagged"))

    # A rule is a pattern over the joined identifiers; what it matches is taken out, so weaker rules do not see it.
    rest, state = F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" ")), []
    found = found.withColumn("rest", rest)
    for k, (name, parts) in enumerate(RULES):
        pattern = "(.*?)".join(f" {p} " for p in parts)
        found = found.withColumn(f"rule_{k}", F.when(F.col("rest").rlike(pattern), name))
        found = found.withColumn("rest", F.regexp_replace("rest", pattern, " ".join(["", *(f"${i}" for i in range(1, len(parts))), ""])))
        state.append(f"rule_{k}")
    names = F.array_distinct(F.concat("tagged", F.array_compact(F.array(*state))))
    names = F.when((F.size(names) == 0) & F.array_contains("ids", "reserved"), F.array(F.lit(RESERVED))).otherwise(names)
    unknown = F.size(F.filter("ids", lambda i: i == "unknown"))
    return found.select("doc_id", names.alias("licences"), F.filter("ids", lambda i: i != "unknown").alias("sentence_ids"), unknown.alias("unknown"))
