"""Language, quality, leaks, licences and web captures."""

import base64
import hashlib
import os
import re
from collections import Counter

from aerolens.llm import language, quality
from aerolens.llm.decontaminate import find_leaks
from aerolens.llm.licences import SENTENCES, scan_licences
from aerolens.llm.warc import assemble, read_records, write_captures
from aerolens.sources.tables import read_table


def test_language_on_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.train(docs.where(~language.held_out()))
    found = language.identify(docs, model).join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").where(language.held_out()).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found) > 100
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 ..."), (None, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify(odd, model).collect()] == [True, True, True, False]


def expected_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs, repeated, seen, lines = Counter(zip(words, words[1:], words[2:])), set(), set(), 0
    for i in range(len(words) - 2):
        if runs[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), lines, len(repeated)


def test_quality_counts_and_verdicts(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    model = quality.train(docs, labels)
    # Invented rows for the odd cases.
    odd = [(-1, None), (-2, ""), (-3, "\n\n \n"), (-4, "a b c a b c\na b\na b\n\na b"), (-5, "é|# ü\té|# ü\r\n"), (-6, "x " * 100), (-7, "A b c a b c")]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    found, text = {r.doc_id: r for r in quality.judge(texts, model).collect()}, dict(texts.collect())
    for i, r in found.items():
        counts = expected_counts(text[i])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
    good = {r.doc_id: r.quality for r in labels.collect()}
    judged = [(r.kept, good[i]) for i, r in found.items() if i in good and not r.base_failed]
    assert sum(kept == bool(label) for kept, label in judged) >= 0.97 * len(judged)
    assert quality.keep_good(docs, model).count() == sum(r.kept for i, r in found.items() if i >= 0)


def test_leaks(spark, sf001):
    benchmark = read_table(spark, sf001, "benchmark")
    item = benchmark.orderBy("item_id").first()
    words = item.text.split()
    reworded = [w if i % 6 or i > len(words) - 6 else "other" for i, w in enumerate(words)]
    filler = "nothing of this stands in any of the items " * 30
    rows = [(1, filler + item.text + filler), (2, filler + " ".join(reworded)), (3, filler), (4, None), (5, ""), (6, item.text.upper())]
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").where("doc_id > 6").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert {(1, item.item_id), (2, item.item_id), (6, item.item_id)} <= found
    assert not {3, 4, 5} & {doc_id for doc_id, _ in found}
    items = [(r.item_id, " ".join(r.text.lower().split())) for r in benchmark.collect() if r.text]
    copied = {(r.doc_id, i) for r in docs.where("text is not null").collect() for i, t in items if t in " ".join(r.text.lower().split())}
    assert len(copied & found) >= 0.9 * len(copied)
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_short_copied_items_among_thousands(spark, sf001):
    """Items of 8 and 16 words, cut from one half of the texts and copied into the other."""
    texts = [r.text.split() for r in read_table(spark, sf001, "documents").where("size(split(text, ' ')) > 150").orderBy("doc_id").limit(400).collect()]
    items = [(10 * i + k, " ".join(words[12 * k : 12 * k + (8, 16)[k % 2]])) for i, words in enumerate(texts[::2]) for k in range(10)]
    docs = [(i, " ".join([*words[:61], items[7 * i][1], *words[61:140]])) for i, words in enumerate(texts[1::2])]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    missed = {(i, items[7 * i][0]) for i, _ in docs} - {(r.doc_id, r.item_id) for r in found}
    assert len(items) >= 1_500 and len(missed) <= 0.01 * len(docs), len(missed)


def test_licences(spark):
    wrapped = "Permission" + SENTENCES["mit-grant"][10:].replace(" to deal", "\nto deal") + ":\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    rows = [(1, "Text\nReleased under the MIT License."), (2, wrapped), (3, "No license at all. None."), (4, None), (5, ""), (6, "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.")]
    found = {r.doc_id: r.licences for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: [], 5: [], 6: ["Apache-2.0", "CC-BY-NC-4.0"]}


GPL_NOTICE = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""


def licences_of(spark, texts):
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.licences for r in sorted(found, key=lambda r: r.doc_id)]


def test_gpl_notice_as_published(spark):
    older = GPL_NOTICE.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2")
    commented = "".join(f" * {line}\n" for line in older.splitlines())
    assert licences_of(spark, [GPL_NOTICE, older, commented]) == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["GPL-2.0-or-later"]]


def test_common_notices_and_statements(spark):
    lesser = GPL_NOTICE.replace("This program", "This library").replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1")
    stated = {
        lesser: ["LGPL-2.1-or-later"],
        GPL_NOTICE.replace("GNU General", "GNU Affero General"): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": ["ISC"],
        "To the extent possible under law, Ada Example has waived all copyright and related or neighboring rights to Sample Work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.": ["Unlicense"],
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': ["Apache-2.0"],
        "This project is licensed under the MIT License.": ["MIT"],
        "The code is released under the terms of the MIT licence - see the LICENSE file for details.": ["MIT"],
        "All of the text here is available under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
        "It is distributed under the GPLv3+.": ["GPL-3.0-or-later"],
        "This project is not licensed under the MIT License.": [],
        "It uses a parser that is licensed under the MIT License.": [],
        "Nothing is said here about the license.": [],
    }
    assert licences_of(spark, stated) == list(stated.values())


def test_bsd_clauses(spark):
    two = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    three = f"""{two}3. Neither the name of the University nor the names of its contributors may be used
   to endorse or promote products derived from this software without specific prior
   written permission.
"""
    assert licences_of(spark, [two, three]) == [["BSD-2-Clause"], ["BSD-3-Clause"]]


def test_wrapped_notice_beside_a_statement_below_a_heading(spark):
    grant = "Permission" + SENTENCES["mit-grant"][10:].replace(" to deal", "\nto deal")
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."
    text = f"{grant}:\n\n{notice}\n\nOther parts\nLicensed under the Apache License, Version 2.0."
    assert licences_of(spark, [text, f"MIT License\n{text}"]) == [["Apache-2.0", "MIT"]] * 2


def test_captures(spark, tmp_dir):
    # Invented pages; one looks like a record itself.
    rows = [(1, "http://a.example/x", "<p>é</p>"), (2, "http://b.example/", "<p>é</p>"), (3, None, None), (4, "bad url\r\n", ""), (5, "u", "WARC/1.1\r\nContent-Length: 9\r\n\r\n\n\n"), (6, "u", "x\n" * 90_000), (None, "n", "z")]
    write_captures(spark.createDataFrame(rows, "page_id long, url string, html string"), os.path.join(tmp_dir, "w"))
    found = {r.metadata.fields.get("page-id"): r for r in assemble(read_records(spark, os.path.join(tmp_dir, "w"))).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        r, payload = found[page_id and str(page_id)], (html or "").encode()
        assert r.capture.http_length == len(payload) and r.request is not None
        assert r.capture.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.capture.record_type == ("revisit" if page_id in (1, 3) else "response")
        assert r.capture.record_type == "revisit" or bytes(r.capture.payload) == payload
    assert found["1"].capture.refers_to == found["2"].capture.record_id


def _record(number, body):
    return f"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <{number}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


def test_compressed_archives_with_a_damaged_record(spark, tmp_dir):
    import gzip
    import random

    bodies = ["page-id: 1", "page-id: 2", f"note: {random.Random(1).getrandbits(4000):x}", "page-id: 4"]
    records = [_record(i, body) for i, body in enumerate(bodies)]
    cut = b"".join([records[0], records[1].replace(b"page-id", b"pa"), *records[2:]])
    members = [bytearray(gzip.compress(r)) for r in records]
    members[2][200:230] = bytes(30)
    files = {"plain": b"".join(records), "cut": cut, "whole.gz": gzip.compress(b"".join(records)), "each.gz": b"".join(map(gzip.compress, records)), "damaged.gz": b"".join(members)}
    for name, data in files.items():
        folder = os.path.join(tmp_dir, name)
        os.makedirs(folder)
        with open(os.path.join(folder, "x.warc"), "wb") as out:
            out.write(data)
        found = {r["record_id"] for r in read_records(spark, folder).collect()}
        want = {"plain": "0123", "cut": "023", "whole.gz": "0123", "each.gz": "0123", "damaged.gz": "013"}[name]
        assert found == {f"<{i}>" for i in want}, name
