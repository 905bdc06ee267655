"""Save and load a fitted encoder with a release, so that new data is encoded consistently."""

from __future__ import annotations

from tallyworks.operators.sparse_encoding import SparseOneHot
from tallyworks.sources.store import Release


def save_encoder(release: Release, encoder: SparseOneHot) -> SparseOneHot:
    """Write each indicator's position and name to the ``indicators`` table, and return the reloaded encoder."""
    release.write(
        "indicators",
        encoder.levels.selectExpr("*", "column_name || '_' || level AS indicator_name"),
    )
    release.state["one_hot"] = {
        "size": encoder.size,
        "level_bytes": encoder.level_bytes,
    }
    return load_encoder(release)


def load_encoder(release: Release) -> SparseOneHot:
    return SparseOneHot(release.read("indicators"), **release.state["one_hot"])
