"""Jobs for bike-share trip and station data."""
