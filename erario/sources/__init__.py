"""Typed reads of the revenue sheet, price series and raw workbook exports."""
