"""Page weight analyses: distribution, growth and impact on user experience."""
