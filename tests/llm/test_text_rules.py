"""Quality rules, URL filter, licence scan and chat formatting on small rows."""

from __future__ import annotations

import hashlib
import random

from hackney.llm import chat_format, license_scan, quality, url_filter

PROSE = " ".join(f"word{i} of some prose," for i in range(12)) + " and its end."


def test_repeated_windows_match_a_plain_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        found = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert quality.repeated_window_words(words) == len(found)


def test_texts_are_judged_once(spark, capsys):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    quality.keep_good_documents(docs).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_bad_lines_go_and_bad_documents_are_rejected(spark):
    menu = "Home | News | Sport | Weather | About | Contact | Login"
    shouting = " ".join(f"BUY{i}!!" for i in range(40))
    rows = [
        (1, f"{PROSE}\n{menu}\nAll rights reserved.\n{PROSE[::-1]}", "x"),
        (2, shouting, "x"),
        (3, None, None),
        (4, "", "x"),
        (1, f"{PROSE}\n{menu}\nAll rights reserved.\n{PROSE[::-1]}", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, verdict string")
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [(1, f"{PROSE}\n{PROSE[::-1]}", "x")] * 2
    judged = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert not judged[2].kept and not judged[2].base_failed
    assert judged[3].n_words == judged[4].n_words == 0 and judged[3].base_failed
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_menus_go_whatever_separates_them():
    for mark in sorted(quality.MENU_SEPARATORS):
        for entries in ("Home", "News", "Sport"), ("Home", "About us", "Contact us", "Our products"):
            verdict = quality.judge(f"{PROSE}\n{f' {mark} '.join(entries)}")
            assert verdict.clean_text == PROSE, (mark, entries)
    prose = "Either and / or both of them may be sent by post."
    assert quality.judge(prose).clean_text == prose


def test_longest_site_rule_decides(spark):
    urls = {
        "https://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://x.org/.example.com/de/": ("x.org", "/.example.com/de/", None, "allow"),
        "http://www.free-bets.example.com": ("www.free-bets.example.com", "", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "é" * 3000 + ".net/": ("é" * 3000 + ".net", "/", "net/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_licences_are_found_in_order(spark):
    full = ". ".join(license_scan.SENTENCES[n] for n in ("mit-grant", "mit-condition", "mit-warranty"))
    wrapped = full.replace(" of ", "\nof ")
    text = f"A title\nLicensed under the Apache License, Version 2.0.\nMore.\n\n{wrapped}."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "MIT")], "doc_id long, text string")
    rows = license_scan.scan_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.sentences) for r in rows] == [(1, "Apache-2.0", 1), (1, "MIT", 3)]
    assert text[rows[0].start :].startswith("Licensed under the Apache")


def test_every_licence_rule_finds_its_sentences():
    for license_id, names in license_scan.RULES:
        notice = ". ".join(license_scan.SENTENCES[name] for name in names) + "."
        for text in notice, notice.replace(" ", "\n * "), f"A title\n{notice} More follows.":
            found = license_scan.find_licenses(text)
            assert [(f["license"], f["sentences"]) for f in found] == [(license_id, len(names))]
            assert text[found[0]["start"] :][: found[0]["length"]] in (notice, text)
    assert license_scan.find_licenses("This program is free software. It runs.") == []


def test_notices_on_lines_of_their_own_are_found():
    notice = "Licensed under CC BY 4.0"
    wrapped = "This work is licensed under\n# the GNU General Public License,\n# version 3"
    text = f"{notice}\nThe next line goes on\n{wrapped}\nand on\nAll rights reserved\nto its end."
    found = license_scan.find_licenses(text)
    assert [f["license"] for f in found] == ["CC-BY-4.0", "GPL-3.0-only", "LicenseRef-all-rights-reserved"]
    spans = [text[f["start"] :][: f["length"]] for f in found]
    assert spans == [notice, wrapped, "All rights reserved"]


def test_formatted_turns_are_recovered(spark):
    # Made-up turns that hold the template's own control strings.
    parts = ["[INST]", "[/INST]", "</s>", "<<SYS>>", "[ROLE", "\\", " ", "\n", "ok", "]"]
    rng = random.Random(5)
    roles = ["user", "assistant", "system", None, 'a "tool"\n']
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(parts, k=5))) for c in range(40) for t in range(6)]
    rows += [(None, None, "user", None), (7, 9, "assistant", "")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digests = {r.conv_id: r for r in chat_format.conversation_digests(chat_format.format_conversations(table)).collect()}
    for conv in [*range(40), None]:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        told = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        found = digests[conv]
        assert found.n_turns == len(turns)
        assert found.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (found.loss_chars, found.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
