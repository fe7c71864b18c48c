"""House number parsing and county aliases."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbline.functions.names import quoted

# County spellings recognized on parking tickets, keyed by borough code.
COUNTY_SPELLINGS = {
    1: ("man", "mh", "mn", "new", "newy", "ny", "y"),
    2: ("bronx", "bx"),
    3: ("bk", "k", "king", "kings"),
    4: ("q", "qn", "qns", "qu", "queen"),
    5: ("r", "richmond"),
}
COUNTY_ALIASES = {
    spelling: borocode
    for borocode, spellings in COUNTY_SPELLINGS.items()
    for spelling in spellings
}


def house_number(col_name: str, strip_letters: bool = True) -> Column:
    """Parse a house number into an integer join key: ``41-07`` is 4107, and ``12A`` is 12 with ``strip_letters``.

    Returns null unless removing hyphens, surrounding spaces and (optionally) letters leaves ASCII digits below 2^31.
    """
    no_hyphens = f"replace(string({quoted(col_name)}), '-')"
    candidates = (
        [no_hyphens, f"regexp_replace({no_hyphens}, '[A-Za-z]', '')"]
        if strip_letters
        else [no_hyphens]
    )
    cases = " ".join(
        rf"WHEN {candidate} RLIKE r'^ *\d+ *\z' THEN {candidate}"
        for candidate in candidates
    )
    return expr(f"try_cast(CASE {cases} END AS int)")
