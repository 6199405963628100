"""Warehouse-specific business rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Report configuration: pick filters, segment naming and container capacity.

    The defaults are the codes and sizes of the main warehouse.

    Attributes:
        company: Owner of the goods whose picks are reported.
        group_code: The group that this company belongs to.
        site: The main site.
        status: Status code of a successful pick.
        excluded_area_prefix: Storage areas with this prefix are excluded from reports.
        segment: Segment name under which the main site is reported.
        segment_no: Number of that segment, which is part of the container key.
        all_sites: Whether to also report every other site, each as a segment named after the site.
        container_litres: Capacity of one container.
        last_hour: Last hour of the day included in the hourly matrix.
        key_account_category: Tour category of key accounts.
        shuttle_category: Tour category of shuttles.
        late_category: Tour category of late orders.
    """

    company: str = "002"
    group_code: str = "999"
    site: str = "GSL"
    status: str = "OK"
    excluded_area_prefix: str = "V"
    segment: str = "MOK"
    segment_no: int = 1
    all_sites: bool = False
    container_litres: float = 62.5
    last_hour: int = 22
    key_account_category: str = "GK"
    shuttle_category: str = "P"
    late_category: str = "N"

    def __post_init__(self) -> None:
        if not self.container_litres > 0:
            raise ValueError(
                f"container_litres must be above 0, not {self.container_litres}"
            )
        if not 0 <= self.last_hour <= 23:
            raise ValueError(
                f"last_hour must lie between 0 and 23, not {self.last_hour}"
            )


DEFAULTS = Settings()
