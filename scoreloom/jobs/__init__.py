"""Jobs for each stage of the loan model lifecycle. Each takes an input DataFrame and an output location."""
