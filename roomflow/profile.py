"""Site profile: every site-specific constant the jobs depend on, in one place.

The defaults describe the listing site whose captures this library processes.
A different site with the same page layout only needs another profile.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SiteProfile:
    # Origin prepended to every unit link, by plain concatenation.
    origin: str = "https://heyanavi.example"
    # Value of the `source` field of every published record.
    source: str = "heyanavi"
    # Titles of the site's soft-block pages, compared exactly after trimming.
    soft_block_titles: tuple[str, ...] = (
        "【HEYANAVI】アクセス集中に関するお詫び",
        "【HEYANAVI】 ページを表示できません。",
    )
    # Path template of a result page, relative to the origin.
    page_path: str = "/rent/{prefecture}/sa_{city}/?page={page}&pc=50"
    # Root of the published datasets (listing shards and page archive).
    output_root: str = "data/raw/heyanavi"
    # Version stamped on every published record.
    schema_version: int = 2
    # Empty attempts after which a page is given up.
    max_attempts: int = 20
    # Retry delay is base * factor ** attempt seconds.
    backoff_base_s: float = 3.0
    backoff_factor: float = 1.2
    # Pause the crawler keeps between two requests.
    min_request_gap_s: float = 1.0

    # Markup: class tokens of the elements the extraction reads.
    building_class: str = "cassetteitem"
    title_class: str = "cassetteitem_content-title"
    address_class: str = "cassetteitem_detail-col1"
    stations_class: str = "cassetteitem_detail-col2"
    meta_class: str = "cassetteitem_detail-col3"
    station_text_class: str = "cassetteitem_detail-text"
    unit_class: str = "js-cassette_link"
    rent_class: str = "cassetteitem_price--rent"
    fee_class: str = "cassetteitem_price--administration"
    deposit_class: str = "cassetteitem_price--deposit"
    gratuity_class: str = "cassetteitem_price--gratuity"
    madori_class: str = "cassetteitem_madori"
    menseki_class: str = "cassetteitem_menseki"
    link_class: str = "js-cassette_link_href"
    pager_class: str = "pagination-parts"


DEFAULT_PROFILE = SiteProfile()
