"""Detect license notices using conditional compression.

Around a cue such as "licensed", a template-length block of text is extracted for each template
with enough word overlap. The block is compressed with that template as a raw zstandard dictionary,
and templates are ranked by bytes saved, so the most heavily quoted one comes first. They are then
aligned with the text in that order until a word-level diff confirms a match. The scan needs no
shuffle, and only texts containing a cue are sent from the JVM to Python.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from metricloom.llm.frames import limit_arrow_batches, require
from metricloom.llm.kernels import arrays
from metricloom.llm.kernels.notices import LicenseScanner, Vocabulary, words_of
from metricloom.llm.license_templates import (
    CUES,
    DECISIVE_WORDS,
    NEGATION_WORDS,
    GRANTING_WORDS,
    QUALIFIER_WORDS,
    TEMPLATES,
    Template,
)

TOLERANCE = 0.2

_NOTICES_SCHEMA = """array<struct<license: string, start: bigint, end: bigint, verdict: string,
              saved_bytes: int, missing: array<string>, added: array<string>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add the ``notices`` found in each ``text`` and the sorted ``licenses`` they confirm.

    Each notice has a span in code points and lists the words ``missing`` from and ``added`` to the
    template; ``tolerance`` is the maximum fraction of edited words. The ``verdict`` is 'exact',
    'variant' if the differences are immaterial, or 'altered' if they affect a name, a number, a
    negation or the granting verb. A notice is also altered if its sentence has a preceding negation
    or a trailing qualifier, which is then listed in ``added``. Altered notices confirm no license
    and should be reviewed. Ties in bytes saved are broken by template order.

    If the templates include SPDX tags, each identifier in such a tag is a notice. Identifiers with
    a license exception are altered, as are those without a template, which are reported verbatim.

    Null and empty texts have no notices, and long texts are not truncated. Rows are scanned
    independently, including duplicates, and empty input gives empty output. Existing ``notices``
    and ``licenses`` columns are overwritten; all other columns pass through.
    """
    require(0 <= tolerance < 0.5, "tolerance must be at least 0 and below 0.5")
    template_pairs = [tuple(template) for template in templates]
    templates_valid = template_pairs and all(
        len(" ".join(words_of(text))) >= 16 for _, text in template_pairs
    )
    require(
        templates_valid,
        "templates are needed, each with 16 characters of words or more",
    )
    limit_arrow_batches(documents)
    cue_regex = _cue_pattern([text for _, text in template_pairs])
    decisive_words = {
        *DECISIVE_WORDS,
        *(word for name, _ in template_pairs for word in words_of(name)),
    }
    vocabulary = Vocabulary(
        decisive_words, *map(set, (GRANTING_WORDS, NEGATION_WORDS, QUALIFIER_WORDS))
    )
    schema = DataType.fromDDL(_NOTICES_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(template_pairs, cue_regex, vocabulary, tolerance)
        for texts in arrays.iter_text_chunks(batches):
            notices = [
                list(scanner.scan(text)) if text else [] for text in texts.to_pylist()
            ]
            yield pa.array(notices, arrow_type)

    candidate_text = F.when(F.col("text").rlike(cue_regex), F.make_valid_utf8("text"))
    confirmed_sql = "filter(notices, notice -> notice['verdict'] != 'altered').license"
    scanned = documents.withColumn("notices", find_notices(candidate_text))
    return scanned.withColumn(
        "licenses", F.expr(f"sort_array(array_distinct({confirmed_sql}))")
    )


def _cue_pattern(template_texts: Sequence[str]) -> str:
    """Build a prefilter regex from ``CUES`` plus the longest word of any template they miss."""
    cues = list(CUES)
    for words in map(words_of, template_texts):
        if not any(cue in " ".join(words) for cue in cues):
            cues.append(max(words, key=len))
    first_chars = re.escape("".join(sorted({cue[0] for cue in cues})))
    alternation = "|".join(r"\W+".join(map(re.escape, cue.split())) for cue in cues)
    # A lookahead on the first character avoids trying every cue at most positions.
    return f"(?=[{first_chars}{first_chars.upper()}])(?iu:{alternation})"
