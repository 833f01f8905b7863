"""Column expressions shared by the operators and reports.

Every function returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation. Several of them
reproduce rules whose names mislead; the docstrings say where.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by name cleaning: ASCII letters, digits and the space.
NAME_JUNK_PATTERN = "[^a-zA-Z0-9 ]"

# Over ranges of the three phases of a twenty-over innings.
POWERPLAY_OVERS = (1, 6)
MIDDLE_OVERS = (7, 15)
DEATH_OVERS = (16, 20)

# Dismissal kind that does not count as a wicket.
NOT_A_WICKET = "retired hurt"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_legal(wides: str | Column = "wides", noballs: str | Column = "noballs") -> Column:
    """A legal delivery has no wide and no no-ball; a NULL in either is not legal."""
    return (col(wides) == 0) & (col(noballs) == 0)


def clean_name(name: str | Column = "player_name") -> Column:
    """Delete every character but ASCII letters, digits and spaces, then lower-case.

    Spaces are neither trimmed nor collapsed, and different players can clean
    to the same name; reports keyed by the cleaned name merge them.
    """
    return F.lower(F.regexp_replace(col(name), NAME_JUNK_PATTERN, ""))


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text, for comparing team names and decisions."""
    return F.lower(F.trim(col(c)))


def high_impact(
    runs: str | Column = "runs_scored",
    extras: str | Column = "extra_runs",
    wicket: str | Column = "bowler_wicket",
    run_threshold: int = 6,
) -> Column:
    """True when runs plus extras exceed the threshold or the bowler took a wicket; never NULL.

    A plain six is not high impact: the total must be strictly above six.
    """
    return F.when((col(runs) + col(extras) > run_threshold) | (col(wicket) == F.lit(True)), True).otherwise(False)


def margin_category(margin: str | Column = "win_margin", medium: int = 50, high: int = 100) -> Column:
    """'high' above 100, 'medium' strictly between 50 and 100, else 'low'.

    A margin of exactly 100 or 50, and a NULL margin, are 'low'. Runs and
    wickets share one scale because the win type is not consulted.
    """
    m = col(margin)
    return F.when(m > high, "high").when((m < high) & (m > medium), "medium").otherwise("low")


def toss_match_winner(toss_winner: str | Column = "toss_winner", winner: str | Column = "match_winner") -> Column:
    """'Yes' when the toss winner's text equals the match winner's exactly, else 'No' (NULL is 'No')."""
    return F.when(col(toss_winner) == col(winner), "Yes").otherwise("No")


def toss_outcome(toss_winner: str | Column = "toss_winner", winner: str | Column = "match_winner") -> Column:
    """'Won' when the toss winner won the match (exact text), else 'Lost'; no result is 'Lost'."""
    return F.when(col(toss_winner) == col(winner), "Won").otherwise("Lost")


def batting_style(hand: str | Column = "batting_hand") -> Column:
    """'Left-Handed' when the hand contains lower-case 'left', else 'Right-Handed'.

    The test is case-sensitive, so 'Left-hand bat' is Right-Handed.
    """
    return F.when(col(hand).contains("left"), "Left-Handed").otherwise("Right-Handed")


def is_international(country: str | Column = "country_name", home_country: str = "India") -> Column:
    """1 when the country differs from the home country (case-sensitive), else 0; NULL gives 0."""
    return F.when(col(country) != home_country, F.lit(1)).otherwise(F.lit(0))


def age_group(age: str | Column = "age_as_on_match", prime_from: int = 25, prime_to: int = 30) -> Column:
    """'Young' below 25, 'Prime' from 25 to 30 inclusive, otherwise 'Veteran' (NULL is Veteran)."""
    a = col(age)
    return F.when(a < prime_from, "Young").when((a >= prime_from) & (a <= prime_to), "Prime").otherwise("Veteran")


def win_flag(won: str | Column = "isplayers_team_won") -> Column:
    """'Won' when the flag is true, else 'Lost' (NULL is Lost)."""
    return F.when(col(won) == F.lit(True), "Won").otherwise("Lost")


def mom_win_combo(award: str | Column = "is_manofthematch", won: str | Column = "isplayers_team_won") -> Column:
    """'MoM & Won', 'MoM & Lost' or 'Not MoM'; any NULL falls through to 'Not MoM'."""
    a, w = col(award), col(won)
    return (
        F.when((a == F.lit(True)) & (w == F.lit(True)), "MoM & Won")
        .when((a == F.lit(True)) & (w == F.lit(False)), "MoM & Lost")
        .otherwise("Not MoM")
    )


def handedness(hand: str | Column = "batting_hand", skill: str | Column = "bowling_skill") -> Column:
    """'<bat>-<bowl>' from case-sensitive substring tests.

    Bat is 'Right' when the hand contains 'Right', else 'Left'. Bowl is
    'Right' when the skill contains 'right-arm', else 'Left' when it contains
    'Left', else 'None'. So 'Right-arm fast' gives 'None' and a NULL hand 'Left'.
    """
    bat = F.when(col(hand).contains("Right"), "Right").otherwise("Left")
    bowl = (
        F.when(col(skill).contains("right-arm"), "Right")
        .when(col(skill).contains("Left"), "Left")
        .otherwise("None")
    )
    return F.concat_ws("-", bat, bowl)


def years_since(season: str | Column = "season_year", as_of: str | Column | None = None) -> Column:
    """Year of ``as_of`` (today when not given) minus the row's season."""
    ref = F.current_date() if as_of is None else F.to_date(F.lit(as_of)) if isinstance(as_of, str) else as_of
    return F.year(ref) - col(season)


def is_wicket(player_out: str | Column = "player_out", out_type: str | Column = "out_type") -> Column:
    """A dismissal that counts: someone is out and the kind is not 'retired hurt'."""
    return col(player_out).isNotNull() & ~F.coalesce(col(out_type) == NOT_A_WICKET, F.lit(False))


def phase(over: str | Column = "over_id") -> Column:
    """'powerplay' for overs 1-6, 'middle' for 7-15, 'death' for 16-20, otherwise NULL."""
    o = col(over)
    return (
        F.when(o.between(*POWERPLAY_OVERS), "powerplay")
        .when(o.between(*MIDDLE_OVERS), "middle")
        .when(o.between(*DEATH_OVERS), "death")
    )


def row_digest(columns: list[str]) -> Column:
    """A digest of 32 bytes of a row's values, taken of the row as JSON, in which NULL and empty text differ."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


def count_if(cond: Column) -> Column:
    """Number of rows where the condition is true, 0 (not NULL) when there are none."""
    return F.count(F.when(cond, F.lit(1)))


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, NULL when the divisor is 0 or NULL.

    The numerator is scaled before dividing, so the result is rounded once.
    """
    return F.try_divide(col(num).cast("double") * F.lit(float(scale)), col(den).cast("double"))


def percent_half_up(part: str | Column, whole: str | Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``places`` decimals, exactly, as a double.

    The rounding is done in integer arithmetic (``floor((2*10^k*part + whole) /
    (2*whole))`` with ``10^k = 100 * 10^places``), so large counts never hit a
    floating-point or decimal-scale boundary. NULL when ``whole`` is 0.
    """
    unit = 100 * 10**places
    num = F.lit(2 * unit) * col(part).cast("long") + col(whole).cast("long")
    den = F.lit(2) * col(whole).cast("long")
    quotient = (num - F.pmod(num, den)) / den
    return F.when(col(whole) != 0, quotient.cast("double") / F.lit(10**places))
