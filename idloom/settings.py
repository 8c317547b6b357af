"""Load configuration. The defaults link mouse genes to their expression profiles."""

from dataclasses import dataclass
from datetime import date, datetime, time


@dataclass(frozen=True)
class CatalogSearch:
    """Filter criteria that select the catalog rows for a feed."""

    db: str = "gene"
    organism: str = "Mus musculus"
    tag: str = "gene_geoprofiles"


@dataclass(frozen=True)
class ReportWording:
    """Headings and messages used in the discrepancy report."""

    title: str = "GEO Discrepancy Report"
    id_heading: str = "EntrezGene ID"
    reason_heading: str = "Discrepancy"
    unmatched: str = "EntrezGene ID not associated with a marker"
    ambiguous: str = "EntrezGene ID associated with multiple markers"
    shared: str = (
        "EntrezGene ID associated with a marker that has multiple EG associations"
    )
    total: str = "Number of discrepancies: "


@dataclass(frozen=True)
class LoadSettings:
    """Settings for one load, which looks up feed IDs in the source namespace and links them in the target.

    The default `load_date` is fixed for reproducibility; production loads pass their own.

    A truncated feed passes every other check and would delete valid links. With `min_link_share`, the
    load aborts if the new link count is below that fraction of the existing count. With `max_lost_share`,
    it aborts if more than that fraction of existing links would be removed, regardless of how many are added.

    The bulk file uses ISO dates unless `bulk_date_format` is set to a Spark pattern such as `MM/dd/yyyy`.
    """

    source_name: str = "Entrez Gene"
    target_name: str = "GEO"
    type_name: str = "Marker"
    user_name: str = "Xref Load"
    load_date: date = date(2024, 1, 31)
    load_time: time = time.min
    min_link_share: float = 0.0
    max_lost_share: float | None = None
    bulk_date_format: str | None = None
    search: CatalogSearch = CatalogSearch()
    wording: ReportWording = ReportWording()

    @property
    def started_at(self) -> datetime:
        """The load timestamp shown in the report header."""
        return datetime.combine(self.load_date, self.load_time)


DEFAULT_SETTINGS = LoadSettings()
