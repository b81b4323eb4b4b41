"""Analysis of the monthly time series: imputation, trends, forecasts and seasonal profiles."""
