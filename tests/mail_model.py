"""A row-at-a-time Python model of the mail rules, used only to check results.

It reads each message with the standard library's ``email`` parser and
``time.strptime``, so it shares no parsing code with the Spark operators it
checks. It is meant for small test tables only.
"""

from __future__ import annotations

import re
import time
from datetime import datetime, timedelta, timezone
from email.parser import Parser

ADDRESS = r"[!#$%&'*+,\-./=?^_`{|}~\w]+@(\w*\.)?"
OFFSET = re.compile(r"([+-])(\d\d):?(\d\d)|Z")


def decode(payload: bytes | None) -> str | None:
    if payload is None:
        return None
    try:
        return str(payload, "utf-8")
    except UnicodeDecodeError:
        return None


def headers(text: str) -> dict[str, str | None]:
    msg = Parser().parsestr(text)

    def get(name):
        value = msg.get(name)
        if value is None:
            return None
        return str(value).replace("\r\n", "\n").replace("\r", "\n")

    return {k: get(k) for k in ("From", "To", "Cc", "Bcc", "Date", "Message-ID")}


def sent_at(date_raw: str | None) -> datetime | None:
    if date_raw is None:
        return None
    value = date_raw.lstrip()[:-6]
    try:
        tms = time.strptime(value, "%a, %d %b %Y %H:%M:%S %z")
    except ValueError:
        return None
    last = value.split()[-1] if value.split() else ""
    m = OFFSET.fullmatch(last)
    if not m:
        return None
    if tms.tm_sec > 59 or abs(tms.tm_gmtoff) > 18 * 3600:
        return None
    try:
        local = datetime(tms.tm_year, tms.tm_mon, tms.tm_mday, tms.tm_hour, tms.tm_min, tms.tm_sec)
    except ValueError:
        return None
    return (local - timedelta(seconds=tms.tm_gmtoff)).replace(tzinfo=timezone.utc)


def tokens(*values: str | None) -> list[str]:
    joined = ",".join(v for v in values if v is not None)
    return [t.strip() for t in joined.split(",") if t.strip()]


def valid(address: str | None, domain: str) -> bool:
    if address is None:
        return False
    return re.fullmatch(ADDRESS + re.escape(domain), address) is not None


def envelope(payload: bytes | None) -> dict:
    """reason, src, sent_at and recipients of one stored record."""
    out = {"reason": None, "src": None, "sent_at": None, "recipients": []}
    if payload is None:
        out["reason"] = "null_payload"
        return out
    text = decode(payload)
    if text is None:
        out["reason"] = "bad_utf8"
        return out
    h = headers(text)
    out["src"] = h["From"]
    out["recipients"] = tokens(h["To"], h["Cc"], h["Bcc"])
    out["sent_at"] = sent_at(h["Date"])
    if h["Date"] is None:
        out["reason"] = "no_date"
    elif out["sent_at"] is None:
        out["reason"] = "bad_date"
    elif out["src"] is None and out["recipients"]:
        out["reason"] = "no_sender"
    return out


def transmissions(payloads, domain: str) -> set[tuple[str, str, datetime]]:
    result = set()
    for p in payloads:
        env = envelope(p)
        if env["reason"] is not None or not valid(env["src"], domain):
            continue
        for dst in env["recipients"]:
            if dst != env["src"] and valid(dst, domain):
                result.add((env["src"], dst, env["sent_at"]))
    return result


def edges(triples) -> dict[tuple[str, str], int]:
    out: dict[tuple[str, str], int] = {}
    for s, d, _ in triples:
        out[(s, d)] = out.get((s, d), 0) + 1
    return out


def degrees(edge_weights: dict[tuple[str, str], int]) -> dict[str, tuple[int, int]]:
    deg: dict[str, list[int]] = {}
    for (s, d), w in edge_weights.items():
        deg.setdefault(s, [0, 0])[0] += w
        deg.setdefault(d, [0, 0])[1] += w
    return {k: (v[0], v[1]) for k, v in deg.items()}
