"""Names of the 99 client features and the feature sets used by the jobs.

The names are part of the public interface: saved models and stored tables depend on their exact spelling.
"""

from dataclasses import dataclass

# Column prefixes for the two time windows: all history, and purchase lines since the cutoff.
ALL_HISTORY, RECENT = "", "last_"
WINDOWS = (ALL_HISTORY, RECENT)

STATISTIC_SUFFIXES = {"mean": "", "max": "_max", "min": "_min", "std": "_std"}


def expand_window_names(*names: str) -> tuple[str, ...]:
    """Return the names prefixed for each window: all history first, then recent."""
    return tuple(window + name for window in WINDOWS for name in names)


@dataclass(frozen=True)
class FeatureFamily:
    """A group of eight features: four statistics of a per-transaction or per-store measure, in both windows."""

    name: str
    logged: bool = True

    @property
    def features(self) -> tuple[str, ...]:
        """The family's feature names."""
        return expand_window_names(
            *(self.name + suffix for suffix in STATISTIC_SUFFIXES.values())
        )


def get_feature_names(*families: FeatureFamily) -> tuple[str, ...]:
    """Return the feature names of the given families, with all-history features first."""
    return expand_window_names(
        *(f.name + suffix for f in families for suffix in STATISTIC_SUFFIXES.values())
    )


# Feature family for each transaction measure.
MEASURE_FAMILIES = {
    "purchase_sum": FeatureFamily("purch_sum"),
    "product_quantity": FeatureFamily("product_quant"),
    "regular_points_received": FeatureFamily("reg_rec", logged=False),
    "express_points_received": FeatureFamily("exp_rec", logged=False),
    "regular_points_spent": FeatureFamily("reg_spent", logged=False),
    "express_points_spent": FeatureFamily("exp_spent", logged=False),
    "trn_sum_from_iss": FeatureFamily("trn_sum_from_iss"),
    "trn_sum_from_red": FeatureFamily("trn_sum_from_red"),
    "n_products": FeatureFamily("uniq_prod_by_trunc"),
}

# Feature family for the distinct product count per store.
STORE_VARIETY = FeatureFamily("product_uni")

LINE_COUNT = "count_all_purschases"
STORE_COUNT = "count_all_stores"
FAVOURITE_COUNT = "lovely_prod_count"
ACTIVITY_FEATURES = expand_window_names(LINE_COUNT, STORE_COUNT)
FAVOURITE_FEATURES = expand_window_names(FAVOURITE_COUNT)

CARD_FEATURES = (
    "gender_M",
    "gender_F",
    "gender_U",
    "age",
    "first_issue_time",
    "first_redeem_time",
    "issue_redeem_delay",
)
CALENDAR_FEATURES = tuple(
    f"first_{event}_{part}"
    for event in ("issue", "redeem")
    for part in ("day", "month", "year")
)

ALL_FEATURES = (
    *CARD_FEATURES,
    *CALENDAR_FEATURES,
    *ACTIVITY_FEATURES,
    *FAVOURITE_FEATURES,
    *get_feature_names(*MEASURE_FAMILIES.values(), STORE_VARIETY),
)

# The 53 features used by the scoring job, in feature vector order.
SELECTED_FEATURES = tuple("""
    first_issue_month reg_spent_std last_lovely_prod_count product_quant_max last_product_uni_max
    trn_sum_from_iss_max gender_M first_redeem_day gender_U last_uniq_prod_by_trunc_max count_all_purschases
    last_purch_sum_max last_count_all_stores last_reg_rec_max exp_rec_std first_redeem_time trn_sum_from_red_std
    last_count_all_purschases issue_redeem_delay reg_rec_std product_uni_max uniq_prod_by_trunc_max
    first_issue_day uniq_prod_by_trunc_std last_product_uni_std age purch_sum_max last_trn_sum_from_iss_std
    first_issue_year first_redeem_month count_all_stores last_trn_sum_from_red_std trn_sum_from_iss_std
    last_trn_sum_from_red_max product_uni_std exp_rec_max last_product_quant_std lovely_prod_count
    trn_sum_from_red_max last_exp_spent_std gender_F last_uniq_prod_by_trunc_std purch_sum_std exp_spent_std
    product_quant_std last_product_quant_max last_trn_sum_from_iss_max first_redeem_year last_reg_spent_max
    reg_rec_max last_reg_spent_std last_purch_sum_std first_issue_time
    """.split())

FEATURE_SETS = {
    "profile": CARD_FEATURES,
    "kept": SELECTED_FEATURES,
    "full": ALL_FEATURES,
}
