"""Reporting currencies and exchange rate constants."""

# Sales and rents are converted at the market's customary rate; the rate table lists the peg.
AED_PER_USD = 3.67
AED_PEG = 3.673

# Public monthly series ID -> currency code, in the rate table's column order.
SERIES_CURRENCIES = {
    "EXUSEU": "EUR",
    "EXUSUK": "GBP",
    "EXJPUS": "JPY",
    "EXCAUS": "CAD",
    "EXSZUS": "CHF",
    "EXUSAL": "AUD",
    "EXINUS": "INR",
    "EXCHUS": "CNY",
}
# Series quoted in USD per unit of foreign currency; all others are foreign currency per USD.
USD_QUOTED_SERIES = ("EXUSEU", "EXUSUK", "EXUSAL")
