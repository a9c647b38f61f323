import re

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from wordmill.llm import quality
from wordmill.llm.licenses import license_notices
from wordmill.llm.main_text import blocks, main_text, repeated_words
from wordmill.llm.personal_data import BASE_KINDS, listed, personal_data, redact

# All personal data here is made up for the tests; the card number is a published test number.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "é a.b@c.de,x@y.z_q@r.st 1.2.3.4.5.6.7.8 256.1.1.1", "4111 1111 1111 1111 and 4111111111111112", "+1 (017) 555-7713. +12 3",
    "12-4111-1111-1111-1111", "a@b", "🎉 me@here.org", None, "", "9" * 2000, "a" * 2000, "1 " * 500, "x@" + "ab." * 500 + "ab",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    return {"email": True, "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_equals_plain_patterns(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "i int, t string")
    for r in df.select("i", listed(personal_data(F.col("t"), BASE_KINDS)).alias("got")).collect():
        want = [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, TEXTS[r.i] or "") if valid(k, m[0])]
        assert r.got == ",".join(want)


def test_added_kinds_and_redaction(spark):
    texts = ["Call 555-123-4567 or me@x.org", "No. 555-123-4567", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", None]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, spans string")
    redacted = redact(df)
    assert redacted.columns == df.columns
    assert [r.text for r in redacted.orderBy("i").collect()] == ["Call <local_phone> or <email>", texts[1], "<iban>", texts[3], None]


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    stats = quality.document_statistics(spark.read.parquet(f"{folder}/documents.parquet")).cache()
    labels = quality.one_label_per_document(spark.read.parquet(f"{folder}/labels.parquet"))
    model = quality.fit(stats.where(~quality.held_out()).join(labels, "doc_id"))
    tested = quality.score(stats, model).where(quality.held_out()).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.label for r in tested) >= 0.95 * len(tested) > 50


def test_quality_without_labels_and_odd_texts(spark, odd_documents):
    stats = quality.document_statistics(odd_documents)
    none = quality.fit(stats.limit(0).withColumn("label", F.lit(1)))
    assert {r.score for r in quality.score(stats, none).collect()} == {0.5}
    one = quality.fit(stats.withColumn("label", F.lit(1)))
    rows = quality.score(stats, one).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in rows)


PAGE = """<html><head><title>t</title><script>if (a<b) "</p>"</script></head><body><header><h1>Site</h1></header>
<div class="cookie-notice">Cookies<div>ok</div></div><main><article><header><h2>Title &lt;b&gt;</h2><p>By me</p></header>
<p>One <b>two</b><br>three&nbsp;four<p>Next <a href="x>y">link</a><ul><li>a<li>b</ul><form>Search</form><aside>Side</aside></article>
<section class="comments"><article>Nice</article></section></main><footer>End</footer>"""


def test_blocks_of_a_page():
    assert [t for t, article, beside in blocks(PAGE) if article and not beside] == ["Title <b>", "One two three four", "Next link", "a", "b"]


def test_layout_names_around_an_article():
    comments = '<section class="comments"><article>Nice</article></section>'
    pages = [
        f'<html class="has-banner"><body class="single-post no-sidebar"><article class="post comments-open"><p>Text</p><div class="share">Share</div></article>{comments}',
        f'<div class="layout sidebar-right"><div id="search-page"><article>Text</article>{comments}</div></div>',
        f'<div class="with-sidebar"><main role="main"><article>Text</article>{comments}</main></div>',
    ]
    for page in pages:
        assert [t for t, article, beside in blocks(page) if article and not beside] == ["Text"]
    teaser = '<p>A page without an article of its own.</p><div class="related"><article>Teaser</article></div>'
    assert [t for t, _, beside in blocks(teaser) if not beside] == ["A page without an article of its own."]


def test_repeated_runs():
    run = [f"w{i}" for i in range(20)]
    streams = [["a", *run], [*run, "b"], ["c", "d", *run], run[:10], []]
    assert [c.sum() for c in repeated_words(streams)] == [20, 20, 20, 0, 0]
    assert [c.sum() for c in repeated_words([run, run, run, run])] == [0, 0, 0, 0]


@pytest.mark.parametrize("together", [500, 4])
def test_notices_inside_articles_are_dropped(spark, monkeypatch, together):
    monkeypatch.setattr("wordmill.llm.main_text.HOST_PAGES", together)
    # Made-up pages: a notice in most articles of a host, a passage that three of them quote, and copies of one article.
    notice, quote = (" ".join(f"{w}{i}" for i in range(20)) for w in ("notice", "quote"))
    own = [" ".join(f"own{n}x{i}" for i in range(60)) for n in range(12)]
    blocks_of = [[own[n], *([quote] if n < 3 else []), *([notice] if n % 4 else [])] for n in range(12)]
    rows = [(n, "http://a.example/", "<article>" + "".join(f"<div>{b}</div>" for b in found) + "</article>") for n, found in enumerate(blocks_of)]
    rows += [(20 + n, "http://b.example/", f"<article><div>{own[0]}</div><div>copy {n}</div></article>") for n in range(6)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {n: "\n\n".join(b for b in found if b != notice) for n, found in enumerate(blocks_of)}
    assert got == want | {20 + n: f"{own[0]}\n\ncopy {n}" for n in range(6)}


def test_main_text_of_pages(spark):
    slogan = " ".join(f"slogan{i}" for i in range(20))
    bare = [f"<p>{slogan}</p><p>news{i} from{i} page{i}</p>" for i in range(4)]
    pages = [(i, f"http://h.example/{i}", h) for i, h in enumerate([*bare, PAGE, None, ""])] + [(7, None, "<p>plain")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, host string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(df).collect()}
    want = [*[f"news{i} from{i} page{i}" for i in range(4)], "Title <b>\n\nOne two three four\n\nNext link\n\na\n\nb", "", "", "plain"]
    assert got == {i: (t, len(t)) for i, t in enumerate(want)}
    assert main_text(df.limit(0)).count() == 0


def test_rare_boilerplate_on_a_large_host(spark, monkeypatch):
    notice = " ".join(f"notice{i}" for i in range(20))
    texts = [f"<p>news{i} of{i}</p>" + f"<p>{notice}</p>" * (i % 15 == 0) for i in range(45)] + ["<article>Whole</article>", None]
    df = spark.createDataFrame([(i, "http://h.example/", t) for i, t in enumerate(texts)], "page_id bigint, url string, html string")
    want = {i: f"news{i} of{i}" for i in range(45)} | {45: "Whole", 46: ""}
    monkeypatch.setattr("wordmill.llm.main_text.HOST_PAGES", 4)
    assert {r.page_id: r.text for r in main_text(df).collect()} == want


def test_licenses(spark):
    texts = {
        0: "Words.\nLicensed under the Apache License, Version 2.0.\nMore.", 1: "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.", 2: "Released under the MIT License. This work is licensed under the GNU General Public License, version 3.",
        3: "She needs a driving license.", 4: None, 5: "", 6: "The museum is licensed to sell tea.",
    }
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id bigint, text string, id int")
    got = {r.doc_id: (r.licenses, r.n_notices) for r in license_notices(df).collect()}
    assert got == {0: ("Apache-2.0", 1), 1: ("CC-BY-NC", 1), 2: ("GPL,MIT", 2), 3: ("", 0), 4: ("", 0), 5: ("", 0), 6: ("", 0)}


# The usual file headers of each licence, wrapped and commented as in source files.
HEADERS = {
    "GPL": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.""",
    "LGPL": """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */""",
    "AGPL": """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU Affero General Public License as
// published by the Free Software Foundation, either version 3 of the
// License, or (at your option) any later version.""",
    "MPL-2.0": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */""",
    "Apache-2.0": """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation files""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
}


def test_licenses_in_wrapped_headers(spark):
    prose = "word and the other " * 60
    rows = [(f, t) for f, t in HEADERS.items()] + [(f, f"{prose}\n{t}\n{prose}") for f, t in HEADERS.items()]
    rows += [("GPL,MPL-2.0", HEADERS["GPL"] + "\r\n\r\n" + HEADERS["MPL-2.0"]), ("Apache-2.0,MIT", "Released under the MIT License\nor licensed under the Apache License, Version 2.0")]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: (r.licenses, r.n_notices) for r in license_notices(df).collect()}
    assert got == {i: (f, 1 + f.count(",")) for i, (f, _) in enumerate(rows)}


def test_declared_and_denied_licenses(spark):
    isc = """/* Permission to use, copy, modify, and/or distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies. */"""
    rows = [
        ("MIT", "SPDX-License-Identifier: MIT"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0\nimport os"), ("GPL,MIT", "// SPDX-License-Identifier: (GPL-2.0-only OR MIT)"),
        ("LGPL", "x = 1\n/* SPDX-License-Identifier: LGPL-2.1+ */"), ("MIT", 'name: x\nlicense: MIT\nversion: 1'), ("BSD", '  "license": "BSD-3-Clause",'), ("ISC", isc),
        ("", "This project is not licensed under the MIT license."), ("", "It isn't released under the\nGPL, version 2 or later."), ("", "license: see the shop"), ("", "SPDX-License-Identifier: LicenseRef-Mitte"),
        ("MIT", "This work is not licensed under the GNU General Public License, but released under the MIT License."),
    ]
    df = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id bigint, text string")
    assert {r.doc_id: r.licenses for r in license_notices(df).collect()} == {i: f for i, (f, _) in enumerate(rows)}


def article(inner):
    return [t for t, inside, beside in blocks(f"<article>{inner}</article>") if inside and not beside]


def test_words_in_attributes_do_not_cost_article_text():
    for kept in (
        '<p>To <a href="/hidden-valley">the valley</a></p>', '<p title="A hidden gem">Text</p>', '<p data-id="search">Text</p>', '<h2 id="related-work">Text</h2>',
        '<section id="search-algorithms"><p>Text</p></section>', '<div class="social-history">Text</div>', '<section id="search"><p>Text</p></section>',
        '<h2 class="notice">Text</h2>',
    ):
        assert article(kept) in (["To the valley"], ["Text"]), kept
    for dropped in (
        '<div class="ad">x</div>', '<div class="big ad-slot">x</div>', '<div id="comments">x</div>', '<div class="comments-area">x</div>', "<p hidden>x</p>",
        '<ul class=share-links><li>x</ul>', '<div role="navigation">x</div>', '<div style="color:red; display: none">x</div>', '<div data-a="b>c" class="sidebar">x</div>',
    ):
        assert article(f"<p>Text</p>{dropped}") == ["Text"], dropped


def test_many_spans_in_one_text(spark):
    text = " ".join(f"mail me{i}@ex.org, 1.2.3.{i % 300}" for i in range(1500))
    found = spark.createDataFrame([(text,)], "text string").select(listed(personal_data(F.col("text"), BASE_KINDS[:2])).alias("got"), "text")
    want = [f"{k}:{m.start()}:{m.end()}" for k in ("email", "ip") for m in re.finditer(PATTERNS[k], text) if valid(k, m[0])]
    assert found.first().got == ",".join(want) and len(want) > 2500
    plain = re.sub(PATTERNS["ip"], lambda m: "<ip>" if valid("ip", m[0]) else m[0], re.sub(PATTERNS["email"], "<email>", text))
    assert redact(found.select("text")).first().text == plain
