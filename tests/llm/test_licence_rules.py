"""Licence sentences and ordered rules on small texts."""

import textwrap

from grantlens.llm import licence_rules

S = {name: " ".join(text.split()) for name, text in licence_rules.SENTENCES.items()}
CASES = {
    "plain words. And more words.": [],
    None: [],
    "": [],
    "intro.\nReleased under the MIT License.\nmore": ["MIT"],
    "no stop before\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "This work is licensed under the GNU General Public License, version 3. Text goes on.": ["GPL-3.0"],
    "LICENSED under the Apache License, Version 2.0. Released under CC0.": ["Apache-2.0", "CC0-1.0"],
    "Released under CC BY 4.0.": ["CC-BY-4.0"],
    "Distributed under GPLv3": ["GPL-3.0"],
    "Released\nunder Apache-2.0": ["Apache-2.0"],
    "He was licensed under the rules of the town.": [],
    f"Copyright 2020 A.\n\n{S['mit-grant']}\n\n{S['mit-notice']}\n\n{S['mit-warranty']}": ["MIT"],
    f"{S['mit-warranty']}\n\n{S['mit-notice']}\n\n{S['mit-grant']}": [],
    licence_rules.SENTENCES["mit-grant"] + "\n\n" + S["mit-notice"] + "\n" + licence_rules.SENTENCES["mit-warranty"]: ["MIT"],
    f"{S['apache-grant']}\n{S['apache-compliance']} You may obtain a copy.": ["Apache-2.0"],
    "\n".join(S[x] for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-warranty")): ["BSD-2-Clause"],
    f"{S['bsd-grant']}\n1. {S['bsd-source']}\n2. {S['bsd-binary']}\n3. {S['bsd-names']}\n\n{S['bsd-warranty']}": ["BSD-3-Clause"],
    f"{S['gpl-freedom']} {S['gpl-warranty']} without even": ["GPL-3.0"],
    """This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.""": ["GPL-2.0"],
    """This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version.""": ["LGPL-3.0"],
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version.""": ["AGPL-3.0"],
}
CASES |= {
    "This project is licensed under the MIT License - see the file LICENSE.": ["MIT"],
    "License: MIT": ["MIT"],
    "// SPDX-License-Identifier: GPL-3.0-or-later\ncode": ["GPL-3.0"],
    "# SPDX-License-Identifier: MIT": ["MIT"],
    "It is distributed under the terms of the GNU Lesser General Public License,\n * version 2.1, and so on.": ["LGPL-2.1"],
    "The license: mitigation is needed. Released under isced terms.": [],
    S["isc-grant"]: ["ISC"],
    f"x\n\n{S['unlicense-release']}\n\ny": ["Unlicense"],
    S["boost-grant"]: ["BSL-1.0"],
    f"Copyright. {S['zlib-warranty']} In no event": ["Zlib"],
    f"{S['epl-notice']}\n": ["EPL-2.0"],
    "word " * 300_000 + "\nReleased under CC0.": ["CC0-1.0"],
}
NOTICES = {
    "MIT": f"Copyright 2020 A.\n\n{S['mit-grant']}\n\n{S['mit-notice']}\n\n{S['mit-warranty']}",
    "GPL-2.0": S["gpl-freedom"].replace("version 3", "version 2"),
    "Apache-2.0": f"{S['apache-grant']}\n{S['apache-compliance']}\nYou may obtain a copy",
    "BSD-2-Clause": f"{S['bsd-grant']}\n* {S['bsd-source']}\n* {S['bsd-binary']}\n\n{S['bsd-warranty']}",
}
for licence, notice in NOTICES.items():
    lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, 60) or [""]]
    for start, mark, end in (("", "", ""), ("", "# ", ""), ("", "// ", ""), ("", "-- ", ""), ("/*\n", " * ", "\n */"), ("/** ", "", " */")):
        CASES[f"{start}{chr(10).join((mark + line).rstrip() for line in lines)}{end}\ncode();"] = [licence]


def test_cases(spark):
    rows = [(i, text, "x") for i, text in enumerate(CASES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences string")
    got = {r.doc_id: r.licences for r in licence_rules.scanned(docs).collect()}
    assert [got[i] for i in range(len(CASES))] == list(CASES.values())


def test_every_licence_has_a_sentence_of_its_own():
    assert {licence for licence, _ in licence_rules.RULES} == set(licence_rules.NAMES)


def test_every_rule_has_a_stem():
    ids, rules = licence_rules.known_sentences()
    with_stem = {i for sentence, i in ids.items() if any(stem in sentence for stem in licence_rules.STEMS)}
    assert [rule for rule in rules if with_stem.isdisjoint(rule[1])] == []


def test_runs_without_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = licence_rules.scanned(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
