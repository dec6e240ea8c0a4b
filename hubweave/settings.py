"""Source system status codes and site-specific configuration passed to jobs as arguments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

# Jobs never read the system clock, which keeps runs reproducible. The built-in jobs use this
# run time when none is provided.
DEFAULT_RUN_TIME = datetime(2024, 1, 30, 12)

ACTIVE_STATUS = "A"
CLOSED_STATUS = "D"

# Feed B statuses treated as active: for customers and accounts, and for their product holdings.
LIVE_CUSTOMER_STATUSES = ["A", "D"]
LIVE_HOLDING_STATUSES = ["N", "M", "I"]

# Values that identify domain products in the finance catalog and in the hub's copy of it.
DOMAIN_FAMILY = "Domain Products"
DOMAIN_DESCRIPTION = "domain name"


def _default_channel_classes() -> dict[str, Sequence[str]]:
    return {
        "retail": ("retail", "retail2"),
        "oem": ("carrier", "bundle"),
        "reseller": (
            "partner1",
            "partner2",
            "partner3",
            "partner4",
            "partner5",
            "partner6",
        ),
    }


@dataclass(frozen=True)
class FeedBCodes:
    """Reference codes and mappings used to interpret feed B.

    Attributes:
        tenant: The hub tenant assigned to feed B's customers and servers.
        house_account: The company's internal customer id, which is never loaded.
        placeholder_hosts: Host names shared by many servers; the server name is used instead.
        oem_customers: Customers classified as `oem` regardless of their channel code.
        channel_classes: Mapping from each hub sales channel to its feed B channel codes.
        domain_products: Products whose name is a domain to load and link to the customer.
        domain_link_products: Products that can link a customer to a loaded domain.
    """

    tenant: str = "feed_b"
    house_account: str = "house"
    placeholder_hosts: Sequence[str] = ("shared.example.net", "parked.example.net")
    oem_customers: Sequence[str] = ("000000017", "000000042")
    channel_classes: Mapping[str, Sequence[str]] = field(
        default_factory=_default_channel_classes
    )
    domain_products: Sequence[str] = ("DomReg", "DomXfer", "DomPark")
    domain_link_products: Sequence[str] = (
        "DomReg",
        "DomXfer",
        "DomPark",
        "DomRegVps",
        "DomRegNew",
    )


DEFAULT_CODES = FeedBCodes()
