"""Shared medium taxonomy for both markets' raw medium codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CABLE = "TELEVISION_CABLE"
BROADCAST = "TELEVISION_ABIERTA"
RADIO_FM = "RADIO_FM"
RADIO_AM = "RADIO_AM"
MEDIA = [CABLE, BROADCAST, RADIO_FM, RADIO_AM]

# Brazilian AM station whose name does not say AM.
BRAZIL_AM_EXCEPTION = "RADIO ITATIAIA BH"

# Mexico's medium labels, compared exactly (accents and Unicode form included).
MEXICO_CABLE = ["Televisión de Paga"]
MEXICO_BROADCAST = ["Televisión Abierta Nacional", "Televisión Abierta Local"]
MEXICO_FM = ["Radio - FM"]
MEXICO_AM = ["Radio - AM"]


def classify_medium(market: str | Column, code: str | Column, channel: str | Column) -> Column:
    """First matching rule wins; unknown codes become ``UNMAPPED_<market>_<code>``."""
    m = F.col(market) if isinstance(market, str) else market
    c = F.col(code) if isinstance(code, str) else code
    ch = F.col(channel) if isinstance(channel, str) else channel
    br = m == "BRASIL"
    mx = m == "MEXICO"
    radio = br & (c == "RD")
    return (
        F.when(br & (c == "TC"), F.lit(CABLE))
        .when(br & (c == "TV"), F.lit(BROADCAST))
        .when(radio & (ch == BRAZIL_AM_EXCEPTION), F.lit(RADIO_AM))
        .when(radio & F.upper(ch).contains(" AM"), F.lit(RADIO_AM))
        .when(radio, F.lit(RADIO_FM))
        .when(mx & c.isin(MEXICO_CABLE), F.lit(CABLE))
        .when(mx & c.isin(MEXICO_BROADCAST), F.lit(BROADCAST))
        .when(mx & c.isin(MEXICO_FM), F.lit(RADIO_FM))
        .when(mx & c.isin(MEXICO_AM), F.lit(RADIO_AM))
        .otherwise(F.concat(F.lit("UNMAPPED_"), m, F.lit("_"), c))
    )
