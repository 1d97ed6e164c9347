"""Tests for license detection based on sentence matching."""

from stancetide.llm import queries
from stancetide.llm.license_rules import LicenseRule
from stancetide.llm.licenses import scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    with_conflicting_columns,
)

# Abridged license clauses, formatted as synthetic source file headers.
BSD_PREAMBLE = """ * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that these conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form\n *    must reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Copyright (c) 2020 A. Author. All rights reserved.
#
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""
APACHE_HEADER = """# Licensed to the Foundation under one or more contributor license agreements.
# The Foundation licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with the License."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
ZLIB = """Permission is granted to anyone to use this software for any purpose, with these limits:

1. The origin of this software must not be misrepresented."""

CASES = {
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD_PREAMBLE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: (["Unknown"], "unknown"),
    BSD_PREAMBLE
    + BSD_SOURCE_CLAUSE
    + " * You must pay us.\n"
    + BSD_BINARY_CLAUSE: (["Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    GPL.format("", 2): (["GPL-2.0"], "copyleft"),
    GPL.format("Lesser ", 2.1): (["LGPL-2.1"], "weak copyleft"),
    APACHE_HEADER: (["Apache-2.0"], "permissive"),
    f"{ISC}, provided that this notice appears in all copies.": (["ISC"], "permissive"),
    f"{ISC}.": (["0BSD"], "permissive"),
    ZLIB: (["Zlib"], "permissive"),
    "  Apache License\n  Version 2.0, January 2004\n\nTERMS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "weak copyleft",
    ),
    "// Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "This data is made available under the Open Database License.": (
        ["ODbL-1.0"],
        "copyleft",
    ),
    "Released under the Moonbeam Community License.": (["Unknown"], "unknown"),
    "The drink is distributed under license from its inventor.": ([], "none"),
    "Unauthorised copying of this file is strictly prohibited.": (
        ["Proprietary"],
        "proprietary",
    ),
    "LICENCED UNDER GPLv3": (["GPL-3.0"], "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: MIT\nint main;": (["MIT"], "permissive"),
    "Subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-ND 3.0. Code: released under the ISC license.": (
        ["CC-BY-NC-ND-3.0", "ISC"],
        "no derivatives",
    ),
    "Licensed under the Moonbeam Terms. All rights reserved.": (["Unknown"], "unknown"),
    "© 2021 Someone. All Rights\nReserved.": (["All-Rights-Reserved"], "proprietary"),
    "This is not licensed under the GPL.": ([], "none"),
    "The MIT License is popular. Er kam mit der Bahn.": ([], "none"),
    "word " * 100_000
    + "Released into the public domain.": (["Public-Domain"], "public domain"),
} | dict.fromkeys(EDGE_CASE_TEXTS, ([], "none"))


def test_detects_licenses_from_sentence_sequences(spark):
    rows = [(None, text) for text in CASES] * 2
    docs = with_conflicting_columns(documents(spark, rows), "licenses")
    scanned_df = scan_licenses(docs)
    assert scanned_df.columns == [
        *docs.columns,
        "license_category",
        "license_sentences",
    ]
    actual = scanned_df.collect()
    assert [(row.licenses, row.license_category) for row in actual] == list(
        CASES.values()
    ) * 2
    expected_sentences = [
        "copyright",
        "rights_reserved",
        "mit_permission",
        "mit_condition",
    ]
    assert actual[list(CASES).index(MIT)].license_sentences == expected_sentences


def test_cue_prefilter_does_not_skip_known_sentences(spark):
    # Synthetic notices. License names are abbreviated so that only the surrounding text can match the prefilter.
    verbs = "licensed released distributed published provided available offered shared".split()
    grants = [f"{verb} under" for verb in (*verbs, "modify it", "licenses this file")]
    grants += [
        "governed by",
        "covered by",
        "subject to the terms of",
        "released _under_",
    ]
    license_ids = {"the GPL v3": "GPL-3.0", "CC BY-NC 4.0": "CC-BY-NC-4.0"}
    licenses_by_notice = {
        f"Photos: {grant} {name}.": [license_ids[name]]
        for grant in grants
        for name in license_ids
    } | {
        "This is free and unencumbered software. Released into the public domain.": [
            "Unlicense"
        ],
        "Use with or without fee is hereby granted.": [],
        f"{BSD_PREAMBLE}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}All advertising materials mentioning features or use of this "
        f"software must name us.\n{BSD_ENDORSEMENT_CLAUSE}": ["BSD-4-Clause"],
    }
    docs = documents(spark, enumerate(licenses_by_notice))
    actual = scan_licenses(docs).collect()
    assert {row.text: row.licenses for row in actual} == licenses_by_notice
    assert actual == scan_licenses(docs, cue="").collect()


def test_query_detects_licenses_in_sample_corpus(
    spark, corpus_dir, corpus_sql, only_in_the_jvm
):
    license_by_notice = {
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            [
                license_id
                for notice, license_id in license_by_notice.items()
                if notice in text
            ],
        )
        for doc_id, text in collect_sorted_rows(
            corpus_sql("SELECT doc_id, text FROM documents")
        )
    ]
    result = queries.document_licenses(spark, corpus_dir)
    only_in_the_jvm.append(get_physical_plan(result))
    assert collect_sorted_rows(result.select("doc_id", "licenses")) == expected


def test_custom_rules_and_empty_input(spark):
    sentences = {"ask": "ask first", "thank": "say thanks"}
    rules = [LicenseRule("Polite-1.0", "permissive", ("ask", "thank"))]
    docs = documents(spark, {1: "Ask first. Say thanks!", 2: "Say thanks. Ask first."})
    scanned_df = scan_licenses(docs, sentences, rules, cue="")
    assert collect_sorted_rows(scanned_df.select("doc_id", "licenses")) == [
        (1, ["Polite-1.0"]),
        (2, []),
    ]
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert scan_licenses(documents(spark, [])).isEmpty()
