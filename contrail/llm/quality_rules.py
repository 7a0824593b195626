"""Line-first cleaning: judge each line, drop lines that fail, and reject documents that lose too much text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters that end a sentence, before closing quotes or brackets.
SENTENCE_END = re.compile(rb"(?:[.!?:;]|\xe2\x80\xa6|\xe3\x80\x82)(?:[\"')\]]|\xc2\xbb|\xe2\x80[\x99\x9d])*$")
#: A word that carries runs of marks, as in "word!!", "word***" or "word$$$".
MARKED_WORD = re.compile(rb"[!?*#$%&~^=+_]{2,}(?=[.,]?(?:[ \t\r\v\f]|$))")
#: Signs that stand between the items of menus and breadcrumbs.
MENU_SIGNS = frozenset([b"|", b">", b">>", b"/", b"\xc2\xbb", b"\xe2\x80\xba", b"\xc2\xb7", b"\xe2\x80\xa2"])
#: Phrases of page furniture in English, German, French and Spanish, lower case.
BOILERPLATE = re.compile(
    (
        "all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|accept (?:all )?cookies|enable javascript"
        "|click here|read more|sign (?:in|up)|log ?in|subscribe to our|share (?:this|on)|skip to (?:main )?content|back to top|lorem ipsum"
        "|alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|cookie-einstellungen|cookies akzeptieren|javascript aktivieren"
        "|hier klicken|weiterlesen|jetzt (?:anmelden|registrieren)|newsletter abonnieren|zum inhalt springen|zum seitenanfang"
        "|tous droits réservés|politique de confidentialité|conditions d['’]utilisation|mentions légales|accepter (?:tous )?les cookies|activer javascript"
        "|cliquez ici|lire la suite|se connecter|s['’]inscrire|abonnez-vous|aller au contenu|haut de page"
        "|todos los derechos reservados|política de (?:privacidad|cookies)|(?:términos|condiciones) de uso|aviso legal|aceptar (?:todas )?(?:las )?cookies"
        "|haga clic aquí|leer más|iniciar sesión|regístrese|suscríbase|(?:ir|saltar) al contenido|volver arriba"
    ).encode(),
    re.IGNORECASE,
)
#: A line with fewer words needs a sentence end; a longer one is running text without it.
SHORT_LINE = 6
#: Lines up to this many words can be furniture as a whole; in longer ones a phrase is ordinary text.
FURNITURE_LINE = 12
#: Least share of a document's words that must stay, in percent.
KEPT_PERCENT = 50

_SPACE_AND_CONTINUATION = bytes([9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)])
_SYMBOLS = b"#*$%&|<>"


def line_fault(line: bytes, words: list[bytes]) -> str | None:
    """Why a line with words is not running text: punctuation, navigation or boilerplate; None if it is."""
    n = len(words)
    if n < SHORT_LINE and not SENTENCE_END.search(line.rstrip()):
        return "punctuation"
    if 4 * len(MARKED_WORD.findall(line)) > n:
        return "punctuation"
    if b"|" in line or b">" in line or b"/" in line or b"\xc2" in line or b"\xe2" in line:
        if 5 * sum(w in MENU_SIGNS for w in words) > n:
            return "navigation"
    if n <= FURNITURE_LINE and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for k, window in enumerate(windows):
        if counts[window] > 1:
            covered += k + 3 - max(k, end)
            end = k + 3
    return covered


def clean_text(raw: bytes) -> tuple[tuple[int, int, int, int, int, bool, bool, int], bytes]:
    """Counts and verdict of one text, and the text without its failed lines."""
    words = raw.split()
    n = len(words)
    lines, kept_words, good = [], 0, []
    for line in raw.split(b"\n"):
        own = line.split()
        if own:
            lines.append(line)
            if line_fault(line, own) is None:
                kept_words += len(own)
                good.append(line)
    repeats = repeated_words(words)
    failed = n < 50 or 100 * repeats > 50 * n
    facts = (
        n,
        len(raw.translate(None, _SPACE_AND_CONTINUATION)),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeats,
        failed,
        not failed and 100 * kept_words >= KEPT_PERCENT * n,
        n - kept_words,
    )
    return facts, b"\n".join(good)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_dropped_words", "clean_text"]
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()]
    for batch in batches:
        for a in range(0, batch.num_rows, 500):
            part = batch.slice(a, 500)
            rows = [clean_text(x or b"") for x in part.column(1).cast(pa.binary()).to_pylist()]
            columns = [pa.array(c, t) for c, t in zip(zip(*(r[0] for r in rows)), kinds)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array([r[1] for r in rows], pa.binary()).cast(pa.string())], names)


def clean_documents(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Clean each document line by line, one row per input row.

    Returns ``key``; the counts n_words, word_chars (characters in words), n_symbols, n_dup_lines and
    n_repeat_words; base_failed (under 50 words, or over half of them in repeated 3-word windows); kept;
    n_dropped_words and clean_text, the text of the lines that passed. Null and empty texts have zero
    counts and are not kept. Other columns are ignored.
    """
    schema = "key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, n_dropped_words long, clean_text string"
    rows = documents.select(documents[key].cast("long").alias("key"), documents[text].alias("text"))
    return rows.mapInArrow(_clean, schema).withColumnRenamed("key", key)


def document_quality(spark, base_dir: str) -> DataFrame:
    """Line-rule verdict and text statistics of each document of the ``documents`` table."""
    return clean_documents(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("clean_text")
