from moodgauge.cli import main

main()
