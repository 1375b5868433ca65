"""Java regular expressions that define how raw mail is read.

Every pattern here is evaluated by Spark's JVM regex engine inside generated
code, so parsing never leaves the executor JVM. Repetitions are possessive
(``*+``) so that a header folded over tens of thousands of lines is matched
in a loop instead of by recursion.
"""

from __future__ import annotations

# White space as Python's ``str.isspace`` defines it: the Unicode White_Space
# characters plus the information separators U+001C to U+001F. Once as the
# characters themselves, for trimming, and once as a character class.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = (
    r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000]"
)

# The header block of a raw message: the leading run of lines that are a
# header line (a name of printable ASCII other than space and colon, then a
# colon), a continuation line (starting with space or tab) or an mbox
# ``From `` line. CRLF, CR and LF all end a line. Matching stops at the first
# other line, so the body is never scanned.
HEADER_BLOCK = (
    r"\A(?:(?:From |[!-9;-~]*+:|[ \t])[^\r\n]*+(?:\r\n|\r|\n|\z))*+"
)

# Weekday and month abbreviations of the Date header, as written in English.
WEEKDAYS = "mon|tue|wed|thu|fri|sat|sun"
MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"

# The Date header after its trailing zone label has been cut:
# ``Www, d Mon yyyy h:m:s +hhmm``. Groups: 1 day, 2 month, 3 year, 4 hour,
# 5 minute, 6 second, 7 offset sign, 8 offset hours, 9 offset minutes,
# 10 ``Z``. Names ignore case; ``Z`` must be upper case.
_WS = f"{WHITESPACE_CLASS}++"
MAIL_DATE = (
    rf"\A(?i:{WEEKDAYS}),{_WS}"
    r"(3[01]|[12][0-9]|0[1-9]|[1-9])" + _WS
    + rf"((?i:{MONTHS}))" + _WS
    + r"([0-9]{4})" + _WS
    + r"(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])" + _WS
    + r"(?:([+-])([0-9]{2}):?([0-5][0-9])|(Z))\z"
)

# Characters allowed in the local part of an address, besides Unicode
# letters and digits: ! # $ % & ' * + , - . / = ? ^ _ ` { | } ~
LOCAL_PART_PUNCTUATION = "!#$%&'*+,-./=?^_`{|}~"


def _java_class_escape(chars: str) -> str:
    return "".join("\\" + c if c in "\\[]^-&" else c for c in chars)


def _java_literal(text: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c if ord(c) < 128 else c for c in text)


def address_pattern(domain: str) -> str:
    """Whole-string pattern of a valid address in ``domain``.

    A local part of letters, digits and the punctuation above, ``@``, at most
    one subdomain label of letters, digits or underscores (possibly empty)
    followed by a dot, then ``domain`` exactly, in the case given.
    """
    if not domain:
        raise ValueError("domain must be a non-empty string")
    local = r"[\p{L}\p{N}" + _java_class_escape(LOCAL_PART_PUNCTUATION) + "]++"
    return rf"\A{local}@(?:[\p{{L}}\p{{N}}_]*+\.)?{_java_literal(domain)}\z"


def header_field_pattern(name: str) -> str:
    """Pattern whose group 1 is the value of header ``name`` in an LF block.

    The block must be preceded by a line feed: a pattern that starts with one
    fixed character is found much faster than one that starts with a choice.
    The name matches ignoring case. The value is the rest of the line after
    the colon with leading spaces and tabs removed, followed by each
    continuation line after a line feed.
    """
    if not name or not all(33 <= ord(c) <= 126 and c != ":" for c in name):
        raise ValueError(f"not a header name: {name!r}")
    return (
        rf"\n(?i:{_java_literal(name)}):[ \t]*+"
        r"([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    )
