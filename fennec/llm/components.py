"""Connected components of a table of links between texts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fennec.operators import components as general
from fennec.session import shared_dir


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``), as ``node`` and ``component``.

    A component is named by its smallest node.  All links of a large group end
    at its smallest text after a few rounds; they are joined where they lie and
    don't meet in one task.  Each round is written to the shared folder.  Links
    with a null end or from a node to itself are ignored.
    """
    return general.components(links, f"{shared_dir(links.sparkSession)}/components-{uuid.uuid4().hex}")
