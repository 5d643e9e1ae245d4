"""Derived fields: amounts, dates, codes and dimension attributes."""
