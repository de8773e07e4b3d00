"""Web archives, URL verdicts and licence notices on small rows."""

import hashlib
import io

from pyspark.sql import functions as F

from tally.llm import licenses, url_filter, warc


def test_archives_round_trip_at_any_split(spark, scratch):
    big = "<p>" + "same page " * 200
    pages = [("1", "http://a/ü\n", big), ("2", None, big), ("3", "http://c", ""), ("4", "http://d", "short"), ("5", "http://e", "short"), ("5", "http://e", "WARC/1.1 \x1f"), (None, None, big)]
    rows = spark.createDataFrame([(i, u, p.encode()) for i, u, p in pages], "id string, uri string, payload binary")
    archives = warc.write_archives(warc.with_revisits(rows).repartition(2), f"file://{scratch}/archives")
    want = sorted((i, len(p), hashlib.sha1(p.encode()).hexdigest(), "2" if p == big and i != "2" else None) for i, _, p in pages if i)
    for split in (100, 10_000, 1 << 26):
        got = warc.read_archives(spark, archives, split).collect()
        assert sorted((r.record_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got if r.record_id) == want
        assert len(got) == len(pages) and all((r.type == "revisit") == (r.payload is None) for r in got)
    assert warc.read_archives(spark, archives.where("false")).count() == 0


def test_every_record_belongs_to_one_range():
    parts = [warc.record(str(i), None, bytes([i]) * (i * 37) + warc.MAGIC, "x", None) for i in range(40)]
    data = b"".join(parts)
    for split in (1, 7, 333, len(data)):
        found = [warc.parse(r)[0] for at in range(0, len(data), split) for r in warc.read_range(io.BytesIO(data), at, at + split)]
        assert found == [str(i) for i in range(40)]


def test_url_rules_and_model(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {1: "HTTP://WWW.Example.COM/en/x?q", 2: "http://m.example.com/en/1", 3: "http://a.com/", 4: "http://a.com", 5: None, 6: "no scheme", 7: "http://xcom/a#b", 8: "a://b://c/d"}
    pages = spark.createDataFrame([(i, u, 0) for i, u in urls.items()], "page_id int, url string, features int").withColumn("host", F.lit(1))
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in urls] == [
        ("www.example.com", "/en/x", "www.example.com/en/"), ("m.example.com", "/en/1", "example.com/en/"), ("a.com", "/", "com/"), ("a.com", "", None),
        ("", "", None), ("", "", None), ("xcom", "/a", None), ("b:", "//c/d", None)]
    assert [got[i].verdict for i in (1, 2, 3)] == ["allow", "block", "allow"] and all(r.verdict in ("allow", "block") for r in got.values())
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def test_urls_of_unseen_names(spark):
    rows = url_filter.labelled_urls(spark).withColumn("fold", F.pmod(F.xxhash64("name"), F.lit(4)))
    blocked = {"allow": [], "block": []}
    for fold in range(4):
        judged = url_filter.train(rows.where(F.col("fold") != fold)).transform(url_filter._with_grams(rows.where(F.col("fold") == fold)))
        for r in judged.select("verdict", "prediction").collect():
            blocked[r.verdict].append(r.prediction)
    assert sum(blocked["allow"]) <= 0.02 * len(blocked["allow"]) and sum(blocked["block"]) >= 0.5 * len(blocked["block"])


def test_licence_notices(frame):
    text = "Some prose here.\nReleased under the MIT License.\nThe driver lost the license yesterday.\nLicensed under CC BY-NC 4.0."
    rows = licenses.find_notices(frame([(1, text), (2, None), (3, ""), (4, "no notice"), (5, "Licensed under the Apache License, Version 2.0.")])).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in rows) == [(1, 1, "mit"), (1, 3, "cc-by-nc"), (5, 0, "apache")]


def test_wrapped_licence_notices(frame):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"
    gpl = "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"
    narrow = "Redistribution\nand use in\nsource and\nbinary forms,\nwith or without\nmodification,\nare permitted\nprovided that\nthe following\nconditions are met."
    inside = "\n".join(["the house is old and the road is long"] * 9 + narrow.split("\n") + ["nobody came to see it"] * 9)
    texts = [bsd, f"Some prose here.\n{mpl}\n\nint x;", f"\n{gpl}", f"x\n\n{narrow}\n\ny", inside]
    rows = licenses.find_notices(frame(enumerate(texts))).collect()
    assert sorted((r.doc_id, r.family) for r in rows) == [(0, "bsd"), (1, "mpl"), (2, "gpl"), (3, "bsd"), (4, "bsd")]
    assert [r.paragraph_no for r in rows if r.doc_id == 4] == [9]


def test_notices_without_the_word_licence(frame):
    rows = licenses.find_notices(frame([(1, "Published under CC BY-SA 4.0."), (2, "Released under the GNU GPL version 2 or later."), (2, "Released under the GNU GPL version 2 or later.")])).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in rows) == [(1, 0, "cc-by-sa"), (2, 0, "gpl"), (2, 0, "gpl")]
