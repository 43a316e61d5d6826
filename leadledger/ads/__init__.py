"""Load the ad platform's TSV reports into spend fact tables and the campaign dictionary."""
