"""Study configuration. The defaults relate financial inclusion to GDP per capita in 2017."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from panelmill.models.linear import LeastSquares
from panelmill.operators.panel import Indicator
from panelmill.operators.themes import Theme

# Data sources: a household survey, supply-side data from financial service providers, and the label (GDP).
SURVEY, SUPPLY, GDP = "survey", "supply", "gdp"
GDP_PER_CAPITA = Indicator(GDP, "GDP per Capita")

# The six themes, in feature order.
THEMES = (
    Theme("Account", "account"),
    Theme("Financial institution account", "institution_account"),
    Theme("No account", "no_account"),
    Theme("Used the internet", "used_internet"),
    Theme("Geographical Outreach", "geo_outreach", log_in_charts=True),
    Theme("Use of Financial Services", "use_of_services", log_in_charts=True),
)
SURVEY_THEMES = THEMES[:4]

# Phrases matched against indicator descriptions to select the supply-side indicators.
SUPPLY_PHRASES = (
    "Automated Teller Machines",
    "Other Depository Corporations, Commercial banks, Number of",
    "Use of Financial Services, Assets: Outstanding Loans, Commercial banks, Domestic Currency",
    "Use of Financial Services, Liabilities: Outstanding Deposits, Commercial banks, Domestic Currency",
)

# The indicator plotted on each world map.
MAPS = {
    "account": Indicator(SURVEY, "Account (% age 15+)"),
    "branches": Indicator(
        SUPPLY,
        "Geographical Outreach, Branches, Other Depository Corporations, Commercial banks, Number of",
    ),
    "gdp": GDP_PER_CAPITA,
}

# Models keyed by report title. The SGD entry is the ridge optimum that stochastic gradient descent converges to.
RIDGE_PENALTY = 0.0001
MODELS = {
    "Linear Regression": LeastSquares(),
    "Stochastic Gradient Descent Regression": LeastSquares(alpha=RIDGE_PENALTY),
    "Polynomial Regression": LeastSquares(degree=2),
}


@dataclass(frozen=True)
class Scope:
    """Settings for the data a study loads. A persisted stage is reused only if it was built with the same scope.

    `supply_dataset` filters SDMX responses to those whose request names that dataset. By default all are included.
    If `keep_singletons` is false, SDMX series whose only observation is a single object, not an array, are dropped.
    """

    year: int = 2017
    survey_name: str = "household finance survey"
    gdp_indicator_id: str = "NY.GDP.PCAP.PP.KD"
    supply_years: tuple[int, int] = (2017, 2018)
    supply_phrases: tuple[str, ...] = SUPPLY_PHRASES
    indicator_list: str = "CL_INDICATOR_FAS"
    area_list: str = "CL_AREA_FAS"
    supply_dataset: str | None = None
    keep_singletons: bool = True

    def __post_init__(self):
        start_year, end_year = self.supply_years
        if not start_year <= self.year <= end_year:
            raise ValueError(
                f"The supply years {start_year} to {end_year} don't include the study year {self.year}"
            )


@dataclass(frozen=True)
class Method:
    """Settings for analysing a study's cross-section.

    `shared_map_scale` names a log-scale map whose value range over all shapes, including hidden ones, sets the
    colour scale of every log-scale map. By default each map uses its own range.
    """

    themes: tuple[Theme, ...] = THEMES
    models: Mapping[str, object] = field(default_factory=MODELS.copy)
    maps: Mapping[str, Indicator] = field(default_factory=MAPS.copy)
    hidden_continent: str = "Antarctica"
    test_size: float = 0.2
    seed: int = 10
    n_folds: int = 5
    digits: int | None = 2
    shared_map_scale: str | None = None

    @property
    def features(self) -> list[str]:
        return [theme.feature for theme in self.themes]
