"""Reading rules for payloads, header blocks, dates, recipients and addresses.

Every message here is made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from helpers import archive
from mailnet.functions import columns as C
from mailnet.operators import messages as M
from mailnet.operators import network as N

DATE = "Date: Mon, 31 Jul 2000 05:48:00 -0700 (PDT)"
D = "@example.com"


def _transmissions(spark, text, on_malformed="drop"):
    env = M.message_envelopes(archive(spark, [("k", text)]))
    rows = N.email_network(env, "example.com", on_malformed).collect()
    return sorted(r.dst.split("@")[0] for r in rows if r.src == "a" + D)


def test_decoding_keeps_only_strict_utf8(spark):
    payloads = [
        ("ascii", b"abc"), ("empty", b""), ("fffd", b"\xef\xbf\xbd"), ("bom", b"\xef\xbb\xbfx"),
        ("bad", b"a\xff"), ("overlong", b"\xc0\xaf"), ("surrogate", b"\xed\xa0\x80"), ("null", None),
    ]
    got = {r.record_key: r.text for r in M.decode_messages(archive(spark, payloads)).collect()}
    assert got == {"ascii": "abc", "empty": "", "fffd": "�", "bom": "﻿x"}


HEADER_CASES = {
    "folded": (f"From: a{D}\n{DATE}\nTo: b{D}, \n\tc{D}\n\nx", ["b", "c"]),
    "crlf": (f"From: a{D}\r\n{DATE}\r\nTo: b{D},\r\n c{D}\r\n\r\nx", ["b", "c"]),
    "name case": (f"FROM: a{D}\n{DATE}\ntO: b{D}\n\nx", ["b"]),
    "repeated header": (f"From: a{D}\n{DATE}\nTo: b{D}\nTo: c{D}\n\nx", ["b"]),
    "look-alikes": (f"From: a{D}\n{DATE}\nX-To: c{D}\nReply-To: d{D}\nTo: b{D}\n\nx", ["b"]),
    "header in body": (f"From: a{D}\n{DATE}\nTo: b{D}\n\nCc: c{D}", ["b"]),
    "junk line ends block": (f"From: a{D}\n{DATE}\nTo: b{D}\nnot a header\nCc: c{D}\n\nx", ["b"]),
    "no body": (f"From: a{D}\n{DATE}\nTo: b{D}", ["b"]),
    "mbox line": (f"From z{D} Mon Jul 31\nFrom: a{D}\n{DATE}\nTo: b{D}\n\nx", ["b"]),
    "recipient thrice": (f"From: a{D}\n{DATE}\nTo: b{D}\nCc: b{D}\nBcc: b{D}\n\nx", ["b"]),
    "display name": (f'From: a{D}\n{DATE}\nTo: "Doe, C" <c{D}>, b{D}\n\nx', ["b"]),
    "semicolons": (f"From: a{D}\n{DATE}\nTo: b{D}; c{D}\n\nx", []),
    "case-sensitive self": (f"From: a{D}\n{DATE}\nTo: a{D}, A{D}\n\nx", ["A"]),
    "sender not trimmed": (f"From: a{D} \n{DATE}\nTo: b{D}\n\nx", []),
    "empty tokens": (f"From: a{D}\n{DATE}\nTo: ,b{D},,\nCc:\n\nx", ["b"]),
    "no recipients": (f"From: a{D}\n{DATE}\n\nx", []),
    "no date": (f"From: a{D}\nTo: b{D}\n\nx", []),
    "no sender": (f"{DATE}\nTo: b{D}\n\nx", []),
}


@pytest.mark.parametrize("case", sorted(HEADER_CASES))
def test_header_rules(spark, case):
    text, expected = HEADER_CASES[case]
    assert _transmissions(spark, text) == expected


@pytest.mark.parametrize("case", ["no date", "no sender"])
def test_fail_mode_raises_on_malformed(spark, case):
    with pytest.raises(Exception, match="malformed"):
        _transmissions(spark, HEADER_CASES[case][0], on_malformed="fail")


def test_fail_mode_raises_without_recipients(spark):
    text = f"From: a{D}\nDate: nonsense here\n\nx"
    with pytest.raises(Exception, match="malformed"):
        _transmissions(spark, text, on_malformed="fail")


def test_long_folded_list_does_not_overflow(spark):
    names = [f"r{i}{D}" for i in range(20_000)]
    text = f"From: a{D}\n{DATE}\nTo: " + ",\n\t".join(names) + "\n\nbody"
    env = M.message_envelopes(archive(spark, [("k", text)]))
    assert N.email_network(env, "example.com").count() == 20_000


DATES = {
    "Mon, 31 Jul 2000 05:48:00 -0700 (PDT)": datetime(2000, 7, 31, 12, 48),
    "Fri, 31 Jul 2000 05:48:00 -0700 (PDT)": datetime(2000, 7, 31, 12, 48),
    "mon,  3 jUL 2000 5:8:0 -0700 (PDT)": datetime(2000, 7, 3, 12, 8),
    "Mon, 31 Jul 2000 05:48:00 -07:00 (PDT)": datetime(2000, 7, 31, 12, 48),
    "Mon, 31 Jul 2000 05:48:00 Z (UTC)": datetime(2000, 7, 31, 5, 48),
    "Mon, 31 Jul 2000 05:48:00 +0530 (PDT)": datetime(2000, 7, 31, 0, 18),
    "Mon, 31 Jul 0001 05:48:00 -0700 (PDT)": datetime(1, 7, 31, 12, 48),
    "  Mon, 31 Jul 2000 05:48:00 -0700 (PDT)": datetime(2000, 7, 31, 12, 48),
    "Mon, 31 Jul 2000 05:48:00 -0700": None,
    "Mon, 31 Jul 2000 05:48:00 +0200 (CEST)": None,
    "31 Jul 2000 05:48:00 -0700 (PDT)": None,
    "Mon, 30 Feb 2000 05:48:00 -0700 (PDT)": None,
    "Mon, 31 Jul 2000 05:48:60 -0700 (PDT)": None,
    "Mon, 31 Jul 2000 24:48:00 -0700 (PDT)": None,
    "Mon, 31 Jul 00 05:48:00 -0700 (PDT)": None,
    "Mon, 31 Jul 2000 05:48:00 -1900 (PDT)": None,
    "Mon, 31 Jul 2000 05:48:00 -0700 (PDT) ": None,
    "": None,
}


def test_dates(spark):
    rows = [(i, v) for i, v in enumerate(DATES)]
    df = spark.createDataFrame(rows + [(len(rows), None)], "i int, date_raw string")
    got = {r.i: r.sent_at for r in M.with_sent_at(df).collect()}
    for i, value in enumerate(DATES):
        assert got[i] == DATES[value], value
    assert got[len(rows)] is None


ACCEPTED = ["a.b@example.com", "o'neil+x@example.com", "é@example.com", "a,b@example.com",
            "..@example.com", "A@example.com", "a@mail.example.com", "a@.example.com"]
REJECTED = ["a@x.y.example.com", "a@x-y.example.com", "a@EXAMPLE.com", "a@notexample.com",
            "a@example.com.au", "<a@example.com>", "a b@example.com", "@example.com",
            "a@example.com ", "a@example.com\n", " a@example.com", "<>"]


def test_addresses(spark):
    df = spark.createDataFrame([(a,) for a in ACCEPTED + REJECTED], "a string")
    got = {r.a: r.ok for r in df.select("a", C.is_valid_address("a", "example.com").alias("ok")).collect()}
    assert all(got[a] for a in ACCEPTED)
    assert not any(got[a] for a in REJECTED)


def test_recipient_tokens(spark):
    df = spark.createDataFrame(
        [('"Doe, C" <c@x>', "a@x; b@x", None), (None, None, None), ("", " \x1c a \n\t", "b,,c")],
        "to_raw string, cc_raw string, bcc_raw string",
    ).withColumn("message_id", F.lit("m")).withColumn("mailbox", F.lit("x"))
    got = [r.recipients for r in M.recipient_lists(df).collect()]
    assert got == [['"Doe', 'C" <c@x>', "a@x; b@x"], [], ["a", "b", "c"]]


def test_line_endings_and_unicode_space_around_recipients(spark):
    # A made-up message that mixes CRLF, CR and LF and pads its recipients with Unicode white space.
    text = f"To: \u3000a{D}\x85,\r\n\t\u2003b{D}\u00a0,\u2028,c d{D}\r{DATE}\r\nFrom: e{D}\n\nTo: x{D}"
    env = M.message_envelopes(archive(spark, [("k", text)])).first()
    assert (env.reason, env.src) == (None, f"e{D}")
    assert env.recipients == [f"a{D}", f"b{D}", f"c d{D}"]


def test_header_values(spark):
    text = f"From: a{D} \nTo: b{D},\n\tc{D}\n{DATE}\nCc:\n\nBcc: z{D}"
    msgs = spark.createDataFrame([("k", text)], "record_key string, text string")
    row = M.parse_headers(msgs).first()
    assert row.from_raw == f"a{D} "
    assert row.to_raw == f"b{D},\n\tc{D}"
    assert row.cc_raw == ""
    assert row.bcc_raw is None
    assert row.date_raw == DATE[len("Date: "):]


def test_byte_order_mark_empties_header_block(spark):
    env = M.message_envelopes(archive(spark, [("k", "﻿" + f"From: a{D}\n{DATE}\nTo: b{D}\n\nx")]))
    assert env.first().reason == "no_date"
