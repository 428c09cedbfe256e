from drillframe.cli import main

main()
