import collections
import datetime
import os
import re

import pandas as pd
import pytest

from strata.operators import mail as ml
from strata.plans import mail as jobs

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _parse(raw):
    """Straightforward Python version of the parsing rules, for comparison."""
    lines = raw.replace("\r\n", "\n").split("\n")
    sep = next((i for i, l in enumerate(lines) if l.strip() == ""), None)
    if sep is None:
        return None, "no_headers"
    heads = []
    for l in lines[:sep]:
        if l[:1] in (" ", "\t") and heads:
            heads[-1] = heads[-1] + " " + l.lstrip(" \t")
        else:
            heads.append(l)
    h = {}
    for l in heads:
        i = l.find(":")
        if i > 0:
            h[l[:i].strip().lower().replace("-", "_")] = l[i + 1:].strip()
    if not h:
        return None, "no_headers"
    for k, reason in [("message_id", "missing_message_id"), ("from", "missing_from"),
                      ("date", "missing_date"), ("subject", "missing_subject")]:
        if k not in h:
            return None, reason
    m = re.match(r"^\s*(?:[A-Za-z]+,?\s+)?(\d{1,2})\s+([A-Za-z]{3})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)", h["date"])
    try:
        d = datetime.datetime(int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1]), int(m[4]), int(m[5]), int(m[6]))
    except Exception:
        return None, "bad_date"

    def split(v):
        return [t.strip() for t in (v or "").split(",") if t.strip()]

    body = "".join("\n" + l for l in lines[sep + 1:] if l.strip() != "")
    return (h["message_id"], h["from"], split(h.get("to")), split(h.get("x_cc")), split(h.get("x_bcc")),
            d, h["subject"], body), None


# Made-up mail for the test.
MAIL = ("Message-ID: <1@example.com>\r\nDate: Fri, 4 May 2001 16:39:00 -0700 (PDT)\r\nFrom: a@example.com\r\n"
        "To: b@example.com, c@example.com,\r\n  d@example.com\r\nSubject: Re: budget\r\nX-cc:\r\nX-bcc:\r\n\r\n"
        "First line\r\n\r\nNote: second line\r\n")


def test_fixture_mail(spark):
    files = spark.createDataFrame(
        [("box/sent/1.", MAIL), ("box/sent/2.", MAIL.replace("Message-ID: <1@example.com>\r\n", "")),
         ("box/sent/3.", MAIL.replace("-0700 (PDT)", "+0100")), ("box/sent_items/4.", MAIL),
         ("box/sent/5.", "no headers at all")],
        "path string, raw string",
    )
    got = {r.path: r for r in ml.parse_mails(files).collect()}
    r = got["box/sent/1."]
    assert r.ok and r.to == ["b@example.com", "c@example.com", "d@example.com"] and r.x_cc == [] and r.x_bcc == []
    assert r.date == datetime.datetime(2001, 5, 4, 16, 39) and r.subject == "Re: budget"
    assert r.body == "\nFirst line\nNote: second line"
    assert got["box/sent/3."].date == r.date
    assert (got["box/sent/2."].ok, got["box/sent/2."].reason) == (False, "missing_message_id")
    assert got["box/sent/5."].reason == "no_headers"
    assert [x.path for x in ml.filter_folder(files, "sent").collect()] == ["box/sent/1.", "box/sent/2.", "box/sent/3.", "box/sent/5."]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_against_python_parser(spark, sf):
    base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    pdf = pd.read_parquet(f"{base}/mail_files.parquet")
    exp = {r.path: _parse(r.raw) for r in pdf.itertuples()}
    got = {r.path: r for r in jobs.parse_mails(spark, base).collect()}
    for p, (v, _) in exp.items():
        g = got[p]
        gv = None if not g.ok else (g.message_id, g["from"], list(g.to), list(g.x_cc), list(g.x_bcc), g.date, g.subject, g.body)
        assert gv == v, p
    assert {r.path: r.reason for r in jobs.mail_parse_errors(spark, base).collect()} == {
        p: reason for p, (v, reason) in exp.items() if v is None}
    good = {p: v for p, (v, _) in exp.items() if v is not None}
    sent = {p: v for p, v in good.items() if "/sent/" in p}

    def first_copy(d):
        best = {}
        for p in sorted(d):
            best.setdefault(d[p][0], d[p])
        return best

    vol = collections.defaultdict(lambda: [0, 0])
    for v in first_copy(sent).values():
        vol[v[1].lower()][0] += 1
        vol[v[1].lower()][1] += len(v[2]) + len(v[3]) + len(v[4])
    assert sorted(tuple(r) for r in jobs.mail_sender_volume(spark, base).collect()) == sorted((k, a, b) for k, (a, b) in vol.items())
    edges = collections.Counter()
    for v in first_copy(good).values():
        for kind, lst in (("to", v[2]), ("cc", v[3]), ("bcc", v[4])):
            for r in {x.lower() for x in lst}:
                edges[(v[1].lower(), r, kind)] += 1
    assert sorted(tuple(r) for r in jobs.mail_recipient_edges(spark, base).collect()) == sorted(k + (c,) for k, c in edges.items())
    paths = collections.defaultdict(list)
    for p, v in good.items():
        paths[v[0]].append(p)
    assert sorted((r.message_id, r.copies, tuple(r.paths)) for r in jobs.mail_duplicates(spark, base).collect()) == sorted(
        (m, len(ps), tuple(sorted(ps))) for m, ps in paths.items() if len(ps) > 1)
    assert sorted(tuple(r) for r in jobs.mail_subject_search(spark, base).collect()) == sorted(
        (p, v[0], v[6]) for p, v in sent.items() if "Re" in v[6])


def test_load_is_idempotent(spark, sf001, tmp_path):
    mails = ml.good_mails(ml.parse_mails(ml.filter_folder(spark.read.parquet(f"{sf001}/mail_files.parquet"), "sent")))
    target = str(tmp_path / "collection")
    first = jobs.load_mails(mails, target).count()
    second = jobs.load_mails(mails, target)
    assert second.count() == first == mails.count()
    assert second.columns == jobs.MAIL_SCHEMA.fieldNames()


def test_file_tree_lists_hidden_folders(spark, tmp_path):
    # Made-up files, including an empty one and one in a hidden folder.
    files = [("m/a/sent/1.", "x\r\ny"), ("m/a/_sent_mail/1.", "z"), ("m/b/sent/archive/2.", "w"),
             ("m/a/sent/3.", ""), ("m/.hidden/4.", "v")]
    for rel, text in files:
        p = tmp_path / "tree" / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(text.encode())
    got = {r.path: r.content for r in jobs.scan_tree(spark, str(tmp_path / "tree")).collect()}
    assert got == dict(files)


def test_file_tree_keeps_odd_names_and_depths(spark, tmp_path):
    deep = "/".join(["_d"] * 20) + "/x"
    files = {"a b/100%.txt": b"1\r\n", "_k=v/f": b"2", deep: b"3", "empty": b"", "sent/bad": b"\xff\xfe", "x.gz": b"plain"}
    for name, data in files.items():
        target = tmp_path / "tree" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)
    got = [(r.path, r.content) for r in jobs.scan_tree(spark, str(tmp_path / "tree")).collect()]
    assert sorted(got, key=str) == sorted(((n, None if n == "sent/bad" else d.decode()) for n, d in files.items()), key=str)


def test_wide_trees_are_listed_by_many_tasks(spark, tmp_path):
    from strata.sources import files

    for i in range(40):
        (tmp_path / "tree" / "only" / f"u{i}" / "sent" / "old").mkdir(parents=True)
        for folder in ("", "sent", "sent/old"):
            (tmp_path / "tree" / "only" / f"u{i}" / folder / "1").write_text("x")
    want = {f"only/u{i}/{folder}1" for i in range(40) for folder in ("", "sent/", "sent/old/")}
    assert {r.path for r in files.list_files(spark, str(tmp_path / "tree")).collect()} == want
    listed = files.list_files(spark, str(tmp_path / "tree"), lambda path: not path.endswith("old"), wide=30)
    assert {r.path for r in listed.collect()} == {p for p in want if "old" not in p}
    inner = listed.where("path like '%sent%'")  # these were listed after the folders had been dealt anew
    assert len({r[0] for r in inner.selectExpr("input_file_name()").collect()}) > 3


def test_archive_load_quarantines_unreadable_files(spark, tmp_path):
    target = tmp_path / "tree" / "u" / "sent"
    target.mkdir(parents=True)
    (target / "1").write_bytes(b"\xff\xfe")  # made up for the test: not UTF-8
    loaded = jobs.archive_load(spark, str(tmp_path / "tree"), str(tmp_path / "mails"), str(tmp_path / "bad"))
    assert loaded.count() == 0
    assert [r.path for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["u/sent/1"]


def test_threads_and_keywords(spark):
    from strata.operators import mail as ml

    # Made-up mails: (path, id, subject, body).
    rows = [("a/1", "m1", "RE: Fwd:plan", "Red red blue"), ("a/2", "m2", "plan ", "blue"), ("b/1", "m2", "Re: other", "green"),
            ("a/3", "m3", "Re : plan", "x"), ("a/4", "m4", "re:\taw:", "x"), ("a/5", "m5", "", "")]
    mails = spark.createDataFrame(rows, "path string, message_id string, subject string, body string")
    assert {r.thread: r.messages for r in ml.thread_sizes(mails).collect()} == {"plan": 2, "Re : plan": 1, "": 2}
    best = {(r.message_id, r["rank"]): (r.term, r.tf, r.score) for r in ml.keywords(mails, 1).collect()}
    assert best[("m1", 1)] == ("red", 2, round(2 * 1.6094379124341003, 9))
    assert ("m5", 1) not in best and best[("m2", 1)][0] == "blue"
