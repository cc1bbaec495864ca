"""Licence scan: known licence sentences, and ordered rules over them.

Each sentence of a text is normalised to lower-case letters and digits and
looked up among sentences known from licences. What is recognised is a sequence
of sentence identifiers. A licence is found where the sequence holds the
identifiers of one of its rules in order, with nothing recognised in between.
Marks of program comments are taken off before. A licence may also be stated by its name, anywhere in a sentence.
Everything runs as column expressions in one pass over the texts.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names under which a text may state its licence, by SPDX identifier.
NAMES = {
    "MIT": ["the MIT License", "MIT License", "the MIT Licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0", "Apache License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL version 2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL version 3", "GPLv3", "GPL-3.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPLv2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License", "BSD-3-Clause"],
    "ISC": ["the ISC License", "ISC License", "ISC"],
    "EPL-2.0": ["the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0", "EPL-2.0"],
    "Zlib": ["the zlib License", "zlib License", "Zlib"],
    "BSL-1.0": ["the Boost Software License, Version 1.0", "the Boost Software License 1.0", "BSL-1.0"],
    "Unlicense": ["the Unlicense", "Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: How such a statement begins.
STATEMENTS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under"]

#: Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    "mit-notice": """The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "mit-warranty": """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.""",
    "apache-grant": """Licensed under the Apache License, Version 2.0 (the "License");""",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl-freedom": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "gpl-warranty": """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;""",
    "mpl-terms": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "cc0-waiver": """Should any part of the Waiver for any reason be judged legally invalid or ineffective under applicable
        law, then the Waiver shall be preserved to the maximum extent permitted taking into account Affirmer's express
        Statement of Purpose.""",
    "isc-grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "epl-notice": """This program and the accompanying materials are made available under the terms of the Eclipse Public
        License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0""",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty.",
    "boost-grant": """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the
        software and accompanying documentation covered by this license (the "Software") to use, reproduce, display,
        distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit
        third-parties to whom the Software is furnished to do so, all subject to the following:""",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "bsd-grant": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met:""",
    "bsd-source": """Redistributions of source code must retain the above copyright notice, this list of conditions and
        the following disclaimer.""",
    "bsd-binary": """Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "bsd-names": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    "bsd-warranty": """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED.""",
}

#: Sentence identifiers in order, by SPDX identifier.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "mit-warranty"]),
    ("Apache-2.0", ["apache-grant", "apache-compliance"]),
    ("GPL-3.0", ["gpl-freedom", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-terms"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("ISC", ["isc-grant"]),
    ("EPL-2.0", ["epl-notice"]),
    ("Zlib", ["zlib-warranty"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-release"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-warranty"]),
]

#: Licences of the GNU family by name and version. Their notices differ in the program's name before and after the grant.
GNU = {
    "GPL-2.0": ("General", 2),
    "GPL-3.0": ("General", 3),
    "LGPL-2.1": ("Lesser General", 2.1),
    "LGPL-3.0": ("Lesser General", 3),
    "AGPL-3.0": ("Affero General", 3),
}
for _licence, (_name, _version) in GNU.items():
    _grant = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _publisher = "as published by the Free Software Foundation"
    _notices = [f"{_grant} version {_version} {_publisher}.", f"{_grant}, version {_version}, {_publisher}."]
    for _sign in ",;":
        _notices += [
            f"{_grant} {_publisher}{_sign} either version {_version} of the License, or (at your option) any later version.",
            f"{_grant} {_publisher}{_sign} version {_version} of the License.",
            f"{_grant} {_publisher}{_sign} version {_version}.",
        ]
    for _i, _notice in enumerate(_notices):
        SENTENCES[f"{_licence}-notice-{_i}"] = _notice
        RULES.append((_licence, [f"{_licence}-notice-{_i}"]))

#: The sentence by which each Creative Commons licence text binds its reader.
for _licence, _name in {
    "CC-BY-4.0": "Attribution",
    "CC-BY-SA-4.0": "Attribution-ShareAlike",
    "CC-BY-NC-4.0": "Attribution-NonCommercial",
    "CC-BY-ND-4.0": "Attribution-NoDerivatives",
}.items():
    SENTENCES[f"{_licence}-terms"] = f"""By exercising the Licensed Rights (defined below), You accept and agree to be bound
        by the terms and conditions of this Creative Commons {_name} 4.0 International Public License ("Public License")."""
    RULES.append((_licence, [f"{_licence}-terms"]))

#: Every rule has a sentence with one of these, so texts without any hold no known licence.
STEMS = ["licen", "permission", "redistribut", "software", "warrant", "released", "distributed", "waiver"]
#: A sentence ends at a list item, at such a sign before white space, and at a blank line.
SENTENCE_END = r"[.!?;:]?\s*\n\s*(?:\d+\.|[*-])\s+|[.!?;:]\s+|\s*\n\s*\n\s*"
#: Marks of program comments at the start of a line, and the end of a block of comments.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|<!--+)(?=\s|$)|\*+/[ \t]*$"


def normalised(sentence: str) -> str:
    """Lower-case runs of letters and digits, separated by single blanks."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def known_sentences() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Identifiers by normalised sentence, and all rules.

    Long sentences are cut where a text's sentences are, so a rule has an
    identifier for each part, the same one wherever the part occurs. A statement such as "Licensed under CC0" is a rule
    of one sentence.
    """
    ids: dict[str, str] = {}
    parts: dict[str, list[str]] = {}
    for name, sentence in SENTENCES.items():
        cut = [normalised(x) for x in re.split(SENTENCE_END, " ".join(sentence.split()) + " ")]
        parts[name] = [ids.setdefault(x, f"{name}-{i}") for i, x in enumerate(cut) if x]
    rules = [(licence, [p for name in names for p in parts[name]]) for licence, names in RULES]
    for licence, names in NAMES.items():
        ids.update({normalised(f"{start} {name}"): f"states-{licence}" for start in STATEMENTS for name in names})
        rules.append((licence, [f"states-{licence}"]))
    return ids, rules


def _stated(text: Column) -> Column:
    """The licences that a text states by name, as in "is licensed under the MIT License" or "SPDX-License-Identifier: MIT"."""
    ids = {normalised(name): licence for licence, names in NAMES.items() for name in names}
    gap = r"[^\p{L}\p{N}]+"
    listed = "|".join(gap.join(name.split()) for name in sorted(ids, key=len, reverse=True))
    start = rf"(?:(?:licen[sc]ed|released|distributed){gap}under(?:{gap}the{gap}terms{gap}of)?|licen[sc]e(?:-identifier)?[ \t]*:){gap}"
    # A version number that goes on, as in GPL-2.01, is another one.
    names = F.regexp_extract_all(F.lower(text), F.lit(rf"{start}({listed})(?![\p{{L}}\p{{N}}]|\.\d)"), F.lit(1))
    known = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))
    return F.transform(names, lambda n: known[F.regexp_replace(n, gap, " ")])


def _recognised(text: Column, sentence_end: str, ids: dict[str, str]) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for pair in ids.items() for x in pair))
    sentences = F.transform(
        F.split(F.lower(text), sentence_end), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    )
    return F.filter(F.transform(sentences, lambda s: known[s]), lambda i: i.isNotNull())


def scanned(docs: DataFrame) -> DataFrame:
    """(doc_id, licences, sentence_ids) for every row of ``docs`` (doc_id, text).

    ``licences`` has the SPDX identifiers found, each once, in alphabetical order,
    and ``sentence_ids`` the known sentences in text order. Both are empty for
    texts without known sentences, for empty texts and for NULL. Texts are read
    twice, as sentences across line breaks and as single lines. Repeated rows are each returned.
    """
    ids, rules = known_sentences()
    lower = F.lower("text")
    likely = reduce(Column.__or__, (lower.contains(stem) for stem in STEMS))
    none = F.array().cast("array<string>")
    bare = F.regexp_replace("text", COMMENT_MARKS, "")
    found = docs.select(
        "doc_id",
        F.when(likely, _stated(bare)).otherwise(none).alias("stated"),
        *(
            F.when(likely, _recognised(bare, end, ids)).otherwise(none).alias(name)
            for name, end in (("across", SENTENCE_END), ("by_line", r"\n"))
        ),
    )

    def licences(sequence: str) -> Column:
        joined = F.concat(F.lit(" "), F.array_join(sequence, " "), F.lit(" "))
        return F.array_compact(
            F.array(*(F.when(joined.contains(f" {' '.join(rule)} "), F.lit(licence)) for licence, rule in rules))
        )

    return found.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.concat("stated", licences("across"), licences("by_line")))).alias("licences"),
        F.when(F.size("across") >= F.size("by_line"), F.col("across")).otherwise(F.col("by_line")).alias("sentence_ids"),
    )
