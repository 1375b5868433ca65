"""Patterns in RE2 syntax that the DuckDB SQL of several jobs shares.

EXPORT_WS is white space as Unicode defines it plus U+001C to U+001F;
EXPORT_DATE is the shape of a Date value once its six-character zone label is
cut; EXPORT_ADDRESS is a valid address of example.com, quoted for SQL.
"""

EXPORT_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
EXPORT_DATE = (
    r"^(?i:mon|tue|wed|thu|fri|sat|sun)," + EXPORT_WS + r"+(3[01]|[12][0-9]|0[1-9]|[1-9])"
    + EXPORT_WS + r"+((?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))" + EXPORT_WS
    + r"+([0-9]{4})" + EXPORT_WS + r"+(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])"
    + EXPORT_WS + r"+(?:([+-])([0-9]{2}):?([0-5][0-9])|(Z))$"
)
EXPORT_ADDRESS = r"^[\p{L}\p{N}!#$%&''*+,\-./=?^_`{|}~]+@([\p{L}\p{N}_]*\.)?example\.com$"
