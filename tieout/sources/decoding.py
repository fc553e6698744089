"""Text decoding of CSV exports: ascii, then utf-8, then Windows-1252."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.sources.discovery import file_extension


def _cp1252_translation() -> tuple[str, str]:
    """Characters that bytes 0x80-0x9F decode to in Latin-1 and in Windows-1252.

    Latin-1 decoding maps each byte to the code point of the same value;
    Windows-1252 differs only in this range.  The five bytes it leaves
    undefined map to themselves here, and their files are refused anyway.
    """
    latin, windows = [], []
    for b in range(0x80, 0xA0):
        latin.append(chr(b))
        try:
            windows.append(bytes([b]).decode("cp1252"))
        except UnicodeDecodeError:
            windows.append(chr(b))
    return "".join(latin), "".join(windows)


_LATIN, _WINDOWS = _cp1252_translation()
# Characters that differ between the two, and those of bytes that Windows-1252 cannot decode.
_DIFFERENT = "[\u0080-\u009f]"
_UNDEFINED_CP1252 = "[\u0081\u008d\u008f\u0090\u009d]"


def _without_mark(text: F.Column, mark: str) -> F.Column:
    """Text without a leading byte-order mark."""
    return F.when(text.startswith(mark), F.substr(text, F.lit(len(mark) + 1))).otherwise(text)


def _windows_text(latin: F.Column) -> F.Column:
    """Latin-1 text as Windows-1252; only lines with a character that differs are translated, letter by letter."""
    lines = F.transform(F.split(latin, "\n"), lambda line: F.when(line.rlike(_DIFFERENT), F.translate(line, _LATIN, _WINDOWS)).otherwise(line))
    return F.array_join(lines, "\n")


def decode_files(files: DataFrame) -> DataFrame:
    """Label and decode every CSV file; workbooks are labelled 'xlsx'.

    Adds ``encoding``, ``refused`` and ``text`` (the decoded content with a
    leading UTF-8 byte-order mark removed).  Files that are neither CSV nor
    workbooks are dropped.

    Each step is a column of its own, so a long text is judged and decoded once
    and only texts that are not UTF-8 are looked at as single bytes.
    """
    ext = file_extension(F.col("file_name"))
    raw = F.col("content").cast("string")
    known = files.filter(ext.isin("csv", "xlsx")).withColumn("_book", ext == "xlsx")
    judged = known.withColumn("_utf8", ~F.col("_book") & F.is_valid_utf8(raw))
    latin = judged.withColumn("_latin", F.when(~F.col("_book") & ~F.col("_utf8"), F.decode(F.col("content"), "ISO-8859-1")))
    windows = latin.withColumn("_defined", ~F.col("_latin").rlike(_UNDEFINED_CP1252)).withColumn(
        "_windows", F.when(F.col("_defined"), _windows_text(F.col("_latin")))
    )
    encoding = (
        F.when(F.col("_book"), F.lit("xlsx"))
        .when(F.col("_utf8") & (F.octet_length("content") == F.char_length(raw)), F.lit("ascii"))
        .when(F.col("_utf8"), F.lit("utf-8"))
        .when(F.col("_defined"), F.lit("cp1252"))
    )
    text = F.when(F.col("_utf8"), _without_mark(raw, "\ufeff")).otherwise(_without_mark(F.col("_windows"), "\u00ef\u00bb\u00bf"))
    return (
        windows.withColumn("encoding", encoding)
        .withColumn("refused", F.col("encoding").isNull())
        .withColumn("text", text)
        .drop("_book", "_utf8", "_latin", "_defined", "_windows")
    )
