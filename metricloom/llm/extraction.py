"""Extract the main content of a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestor
containers, decaying with distance. A container's score is discounted by its link density. The
highest-scoring container is kept, along with the siblings that continue it. Elements whose tag,
name or caption marks them as boilerplate, such as menus, adverts and comments, are excluded from
both scoring and output.

Pages are scored independently, so there is no shuffle and a failed task can simply be retried.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import limit_arrow_batches
from metricloom.llm.kernels import arrays, markup
from metricloom.llm.kernels.articles import ScoredPage


def extract_main_text(pages: DataFrame, separator: str = "\n") -> DataFrame:
    """Add a ``text`` column with each page's main content blocks in order, joined by ``separator``.

    Character references in ``html`` are decoded, whitespace within a block collapses to one space,
    and invalid UTF-8 becomes U+FFFD. Unclosed and unmatched tags are tolerated. Ties go to the
    container that received a score first.

    Null or empty pages, and pages with only boilerplate and links, yield an empty string. Long and
    deeply nested pages are processed in full, in linear time. Rows are processed independently,
    including duplicates, and empty input returns no rows. Other columns pass through, nulls
    included; an existing ``text`` column is replaced.
    """
    limit_arrow_batches(pages)

    @F.arrow_udf("array<string>")
    def extract_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.iter_text_chunks(batches):
            trees = (markup.parse(html or "") for html in chunk.to_pylist())
            blocks = [ScoredPage(tree).main_blocks() for tree in trees]
            yield pa.array(blocks, pa.list_(pa.string()))

    return pages.withColumn(
        "text", F.array_join(extract_blocks(F.make_valid_utf8("html")), separator)
    )
