"""Licence sentences and rules on made-up texts and stored tables."""

from rentwise.llm import licenses
from rentwise.sources.tables import read_table


def found(spark, texts):
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, licences string")
    rows = {r.doc_id: r for r in licenses.licences(frame).collect()}
    assert len(rows) == len(texts)
    return [rows[i].licences for i in range(len(texts))]


def test_rules_follow_the_order_of_sentences(spark):
    s = licenses.SENTENCES
    bsd = [s["bsd-grant"], s["bsd-source"], s["bsd-binary"]]
    wrapped = s["mit-grant"].replace("copy, modify,", "copy,\n   modify,") + "\n\n" + s["mit-notice"].upper()
    texts = [
        None,
        "",
        "no licence is named here. Permission is a word.",
        "some text without a stop\nReleased under the MIT License.",
        "A start. " + s["gpl3-short"] + " " + s["apache-short"] + "\n" + s["apache-short"],
        "\n".join(bsd),
        "\n".join([*bsd, s["bsd-names"]]),
        " ".join(bsd[:1]) + "\n\n" + bsd[2] + " " + bsd[1],
        wrapped,
        "word " * 50_000 + "\n" + s["cc-by-nc-short"],
    ]
    assert found(spark, texts) == [[], [], [], ["MIT"], ["GPL-3.0-only", "Apache-2.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], [], ["MIT"], ["CC-BY-NC-4.0"]]


APACHE_HEADER = """\
Copyright 2020 Nobody

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.
"""
GPL_HEADER = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""


def test_headers_of_source_files(spark):
    def marked(text, mark):
        return "\n".join((mark + line).rstrip() for line in text.splitlines())

    apache = [APACHE_HEADER, *(marked(APACHE_HEADER, mark) for mark in ("# ", "// ", " * ", ";; "))]
    apache += [" ".join(APACHE_HEADER.split("\n\n", 1)[1].split()), APACHE_HEADER.replace("Nobody\n", "Nobody"), APACHE_HEADER.replace("\n", "\r\n")]
    apache.append(apache[1].replace("Apache License, Version", "Apache License,\n# Version"))
    gpl = [GPL_HEADER, marked(GPL_HEADER, "# "), GPL_HEADER.replace("software: you", "software:\nyou")]
    assert found(spark, apache + gpl) == [["Apache-2.0"]] * len(apache) + [["GPL-3.0-or-later"]] * len(gpl)
    rows = licenses.licences(spark.createDataFrame([(0, apache[0]), (1, apache[1])], "doc_id long, text string")).collect()
    assert [r.sentences for r in rows] == [["apache-notice", "apache-use", "apache-copy", "apache-address", "apache-as-is"]] * 2


ZLIB = """\
This software is provided 'as-is', without any express or implied
warranty. In no event will the authors be held liable for any damages
arising from the use of this software.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not
   claim that you wrote the original software.
"""


def test_common_licences_and_short_forms(spark):
    s = licenses.SENTENCES
    gnu = "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public\nLicense as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.\n"
    bsd = "\n".join(s[name] for name in ("bsd-grant", "bsd-source", "bsd-binary")) + "\n"
    cases = {
        gnu.format("", "2"): ["GPL-2.0-or-later"],
        gnu.format("Lesser", "2.1"): ["LGPL-2.1-or-later"],
        GPL_HEADER.replace("GNU", "GNU Affero"): ["AGPL-3.0-or-later"],
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */": ["MPL-2.0"],
        "Copyright 2020 Nobody\n" + s["isc-grant"].replace("software for", "software\nfor"): ["ISC"],
        s["unlicense-free"]: ["Unlicense"],
        s["cc0-waiver"]: ["CC0-1.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "Some words\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR BSD-3-Clause)\nimport os": ["GPL-2.0-only", "BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\n// Copyright Nobody\nint a;": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "Released under GPLv3+.": ["GPL-3.0-or-later"],
        "license: LGPL-3.0": ["LGPL-3.0-only"],
        "Available under the Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This is not licensed under the MIT License.": [],
        "No longer licensed under the MIT License.": [],
        "These files are no longer\nlicensed under the MIT License.": [],
        "It was never released under the MIT License, but is licensed under the Apache License 2.0.": ["Apache-2.0"],
        bsd + s["bsd-names"].replace("the copyright holder", "Somebody Inc."): ["BSD-3-Clause"],
        bsd + "   * Neither the name of Nobody & Co. nor the names of its\n     contributors" + s["bsd-names"].split("contributors")[1]: ["BSD-3-Clause"],
        bsd + s["bsd-author"]: ["BSD-3-Clause"],
        bsd + "This text is about Somebody Inc.": ["BSD-2-Clause"],
        ZLIB: ["Zlib"],
        s["boost-title"] + "\n\n" + s["boost-grant"] + "\n\nThe copyright notices": ["BSL-1.0"],
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)": ["BSL-1.0"],
        "A driving license is needed. MIT is a university.": [],
    }
    assert dict(zip(cases, found(spark, list(cases)))) == cases


def test_every_licence_line_in_the_tables_is_found(spark, mid_dir):
    documents = read_table(spark, mid_dir, "documents")
    named = documents.where("text LIKE '%icensed under%' OR text LIKE '%eleased under%'").select("doc_id")
    result = licenses.licences(documents)
    assert result.count() == documents.count()
    assert {r.doc_id for r in result.where("size(licences) > 0").collect()} == {r.doc_id for r in named.collect()} != set()


def test_empty_table(spark):
    assert licenses.licences(spark.createDataFrame([], "doc_id long, text string")).collect() == []
