"""Device, location and behaviour features derived from individual page events."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, as_column
from ebbline.functions.dates import days_between
from ebbline.functions.numeric import indicator_columns
from ebbline.functions.text import first_matching_label, strip_whitespace

# The service's page names and HTTP status codes.
SONG_PAGE = "NextSong"
THUMBS_UP_PAGE = "Thumbs Up"
THUMBS_DOWN_PAGE = "Thumbs Down"
ADVERT_PAGE = "Roll Advert"
DOWNGRADE_PAGE = "Submit Downgrade"
CANCELLATION_PAGE = "Cancellation Confirmation"
ERROR_PAGE = "Error"
ERROR_STATUS = 404
REDIRECT_STATUS = 307

PAGE_FLAGS = {
    "is_song": SONG_PAGE,
    "thumbs_up": THUMBS_UP_PAGE,
    "thumbs_down": THUMBS_DOWN_PAGE,
    "roll_advert": ADVERT_PAGE,
    "downgrade": DOWNGRADE_PAGE,
}
STATUS_FLAGS = {"is_error": ERROR_STATUS, "is_redirect": REDIRECT_STATUS}

# User agent substrings mapped to labels, in order of precedence.
PLATFORMS = {
    "macintosh": "Mac",
    "mac os": "Mac",
    "windows": "Windows",
    "linux": "Linux",
    "iphone": "iOS",
    "ipad": "iOS",
    "android": "Android",
}
OPERATING_SYSTEMS = {
    "Windows": "Windows",
    "Macintosh": "Mac",
    "iPhone": "iPhone",
    "iPad": "iPad",
    "Android": "Android",
    "Linux": "Linux",
}


def page_flags(
    page: ColumnOrName, flags: Mapping[str, str] = PAGE_FLAGS
) -> dict[str, Column]:
    """Build 0/1 indicator columns for pages that reflect user behaviour."""
    return indicator_columns(page, flags)


def status_flags(status: ColumnOrName) -> dict[str, Column]:
    """Build 0/1 indicator columns for failed and redirected requests."""
    return indicator_columns(status, STATUS_FLAGS)


def account_age_days(timestamp: ColumnOrName, registration_ts: ColumnOrName) -> Column:
    """Return the account age in fractional days; negative before registration."""
    return days_between(timestamp, registration_ts)


def platform_of(user_agent: ColumnOrName) -> Column:
    """Extract the platform family, ignoring case. Most phones are classified as Mac or Linux."""
    return first_matching_label(
        F.lower(as_column(user_agent)), PLATFORMS, "Other", if_null="Unknown"
    )


def os_of(user_agent: ColumnOrName) -> Column:
    """Extract the operating system, distinguishing phones and tablets from desktops."""
    agent = as_column(user_agent)
    os_name = first_matching_label(agent, OPERATING_SYSTEMS, "Other", if_null="Other")
    return F.when(agent == "", "Unknown").otherwise(os_name)


def state_of(
    location: ColumnOrName, part: Literal["second", "last"] = "second"
) -> Column:
    """Extract the state from a 'City, State' location, or 'Unknown' if there is no comma."""
    location_col = as_column(location)
    state = F.split_part(
        location_col, F.lit(","), F.lit({"second": 2, "last": -1}[part])
    )
    return F.when(location_col.contains(","), strip_whitespace(state)).otherwise(
        "Unknown"
    )
